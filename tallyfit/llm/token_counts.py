"""Count byte-level BPE tokens (Sennrich et al. 2016) without computing token ids.

Every merge turns two symbols into one, so a word's token count is its byte length minus its merge
count. A heap tracks the lowest-ranked adjacent pair and a linked list tracks its neighbours, so
counting takes ``O(n log n)`` time even for a word of millions of bytes.
"""

import json
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from tallyfit.llm.batches import map_texts, offsets_of, segment_sums
from tallyfit.llm.vocabulary import (
    BoundedCache,
    Segments,
    read_tokenizer,
    bytes_to_unicode,
)

MergeRanks = dict[tuple[str, str], int]

# The most common kind of segment: a single word, which needs no pre-tokenization.
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def token_count(spark: SparkSession, text: Column | str, tokenizer_file: str) -> Column:
    """Count the tokens in a full text using a byte-level BPE file in ``tokenizers`` format.

    No special tokens are added, and one that appears in the text counts as a single token, as in
    ``tokenizers``. A null or empty text has zero tokens. Other tokenizer types are rejected.
    """
    config = json.loads(read_tokenizer(spark, tokenizer_file))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    merges = config["model"]["merges"]
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    ranks = spark.sparkContext.broadcast(
        {tuple(pair): rank for rank, pair in enumerate(pairs)}
    )
    special_tokens = [token["content"].encode() for token in config["added_tokens"]]
    return map_texts(text, lambda: _TokenCounter(ranks.value, special_tokens), "bigint")


def count_merges(word: str, ranks: MergeRanks) -> int:
    """Count the BPE merges applied to a word, lowest rank first and leftmost first on ties."""
    # A symbol is stored at the index of its first character. The empty sentinels have no rank.
    symbols = ["", *word, ""]
    prev_index = list(range(-1, len(word) + 1))
    next_index = list(range(1, len(word) + 3))
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, zip(word, word[1:])), 1)
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)

    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        n_merges += 1
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        model.get("type", "BPE") == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and not any(
            token[option] for token in added_tokens for option in _ADDED_TOKEN_OPTIONS
        )
    )


class _TokenCounter:
    """Counts tokens for batches of texts within one task."""

    def __init__(self, ranks: MergeRanks, special_tokens: list[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._ranks = ranks
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._counts = BoundedCache()

    def __call__(self, texts: list[bytes]) -> pa.Array:
        parts_by_text = [self._special.split(text) for text in texts]
        n_parts = np.array([len(parts) for parts in parts_by_text])
        segments = Segments([part for parts in parts_by_text for part in parts])
        counts = np.array(
            self._counts.results(segments.distinct, self._count_segment), np.int64
        )
        n_regular_tokens = segment_sums(
            counts[segments.codes], segments.offsets[offsets_of(n_parts)]
        )
        return pa.array(n_regular_tokens + n_parts - 1)

    def _count_segment(self, segment: bytes) -> int:
        text = segment.decode(errors="replace")
        if _LATIN_WORD.fullmatch(text):
            return len(segment) - count_merges(bytes_to_unicode(segment), self._ranks)
        return sum(
            len(word) - count_merges(word, self._ranks) for word, _ in self._split(text)
        )
