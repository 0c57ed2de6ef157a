"""Benchmark contamination detection using approximate string matching.

By the pigeonhole principle, if an item occurs with at most ``k`` edits and is split into ``k + 1``
pieces, at least one piece matches exactly. Exact piece hits therefore give every candidate
position, and Myers' bit-parallel algorithm (1999) verifies the edit distance there. An edit
inserts, deletes or substitutes a word. Case, punctuation, whitespace and Unicode compatibility
forms are ignored, and in scripts written without spaces each character counts as a word.
"""

import pickle
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from tallyfit.llm.batches import chunks, map_texts, concat_ranges
from tallyfit.llm.words import PUNCTUATION_TRANSLATION, WordSpans, ngram_hashes
from tallyfit.operators.skew import join_by_group
from tallyfit.sources.scratch import materialize

WORDS_PER_EDIT = 5
MIN_WORDS = 8
# Approximate amount of benchmark text whose index a task holds in memory at a time.
BLOCK_BYTES = 16 << 20

_MATCH_FIELDS = ["item_id", "item_words", "distance", "end_word"]
_WINDOW_BATCH_SIZE = 1 << 18
# Captures Thai, kana and Han characters; also matches any other non-ASCII, non-word character.
_UNSPACED_OR_SEPARATOR = re.compile(r"([\u0e01-\u0e5b\u3041-\u9fff])|[^\w\x00-\x7f]")
_NON_LATIN_CHAR = re.compile(r"[^\x00-\x7fß-öø-ÿ]")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    words_per_edit: int = WORDS_PER_EDIT,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the benchmark items (``item_id, text``) leaked in each document (``doc_id, text``).

    An item of ``n`` words matches with up to ``n // words_per_edit`` edits. ``leaks`` is a sorted
    array with one entry per matched item: ``item_id``, ``item_words``, the minimum ``distance``,
    and ``end_word``, the exclusive end offset in words of the first match at that distance.

    Items shorter than ``min_words`` words occur in ordinary prose by chance, so they only match
    texts no longer than the item plus its allowed edits. Items with no words match nothing.
    Items are deduplicated, and a null ``item_id`` is preserved. Every document row is returned,
    and null or empty texts have no leaks.

    Documents are scanned once per ``block_bytes`` of benchmark text and never materialized. They
    are shuffled, once, only if the hits from blocks after the first are too large to broadcast.
    """
    rows = docs.select("doc_id", "text")
    annotated = _with_leaks(rows, benchmark, words_per_edit, min_words, block_bytes)
    return annotated.select("row.doc_id", sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    words_per_edit: int = WORDS_PER_EDIT,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which ``find_leaks`` finds no leaks, with all columns unchanged."""
    annotated = _with_leaks(docs, benchmark, words_per_edit, min_words, block_bytes)
    return annotated.where(array_size("leaks") == 0).select("row.*")


def best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of a pattern in a text.

    One column of the distance matrix is encoded as two bit vectors, marking its positive and
    negative vertical deltas. Python's arbitrary-precision integers allow patterns of any length.
    """
    symbol_masks: dict[int, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    distance, best = len(pattern), (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            best = min(best, (distance, end))
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return best


class PieceIndex:
    """Index of the pieces in one block of benchmark items, sorted by hash."""

    def __init__(
        self,
        ids: list[int | None],
        texts: list[bytes],
        words_per_edit: int,
        min_words: int,
    ) -> None:
        words = _words(texts)
        sizes = np.diff(words.offsets)
        non_empty = np.flatnonzero(sizes)
        self._ids = [ids[item] for item in non_empty]
        self._words = words.hashes()
        self._starts = words.offsets[non_empty]
        self._sizes = sizes[non_empty]
        self._budgets = sizes[non_empty] // words_per_edit
        self._longest_host = np.where(
            self._sizes < min_words, self._sizes + self._budgets, np.inf
        )

        item = np.repeat(np.arange(len(non_empty)), self._budgets + 1)
        piece_idx = concat_ranges(0, self._budgets + 1)
        n_pieces = self._budgets[item] + 1
        piece_starts = piece_idx * self._sizes[item] // n_pieces
        lengths = (piece_idx + 1) * self._sizes[item] // n_pieces - piece_starts
        self._lengths = np.unique(lengths).tolist()
        hashes = np.zeros(len(item), np.uint64)
        for length in self._lengths:
            positions = (self._starts[item] + piece_starts)[lengths == length]
            hashes[lengths == length] = ngram_hashes(self._words, length)[positions]

        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item[order]
        self._begins = piece_starts[order]
        # Prefilter on a sparse bitmap of hash prefixes, so most n-grams skip the binary search.
        self._slot_bits = min(len(hashes).bit_length() + 6, 24)
        self._maybe_piece = np.zeros(1 << self._slot_bits, bool)
        self._maybe_piece[self._slots(hashes)] = True

    def search(self, texts: list[bytes]) -> pa.Array:
        """Return the leaks found in each text."""
        words = _words(texts)
        hashes = words.hashes()
        best_matches: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
        for text, item, start, stop in self._windows(hashes, words.offsets):
            pattern = self._words[self._starts[item] :][: self._sizes[item]].tolist()
            window = hashes[start:stop].tolist()
            # Lower bound: each item word missing from the window requires at least one edit.
            if len(set(pattern).difference(window)) > self._budgets[item]:
                continue
            distance, end = best_match(pattern, window)
            if distance <= self._budgets[item]:
                match = distance, start + end - int(words.offsets[text])
                best_matches[text][item] = min(
                    match, best_matches[text].get(item, match)
                )
        leaks = [
            [
                (self._ids[item], self._sizes[item], *match)
                for item, match in matches.items()
            ]
            for matches in best_matches
        ]
        return pa.array(
            leaks, pa.list_(pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS]))
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)

    def _hits(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return hits as three rows: word position, first matching piece index and match count."""
        hits = [np.empty((3, 0), np.int64)]
        for length in self._lengths:
            ngrams = ngram_hashes(word_hashes, length)
            positions = np.flatnonzero(self._maybe_piece[self._slots(ngrams)])
            first = np.searchsorted(self._hashes, ngrams[positions], "left")
            counts = np.searchsorted(self._hashes, ngrams[positions], "right") - first
            hits.append(np.stack([positions, first, counts])[:, counts > 0])
        return np.hstack(hits)

    def _windows(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield candidate windows as (text index, item index, start, stop), merging overlaps."""
        positions, first, counts = self._hits(word_hashes)
        for batch in chunks(counts, _WINDOW_BATCH_SIZE):
            piece = concat_ranges(first[batch], counts[batch])
            position = np.repeat(positions[batch], counts[batch])
            item = self._items[piece]
            text = np.searchsorted(offsets, position, "right") - 1
            aligned = position - self._begins[piece]
            within_length_limit = (
                offsets[text + 1] - offsets[text] <= self._longest_host[item]
            )
            order = np.lexsort([aligned, item, text])
            if not len(order := order[within_length_limit[order]]):
                continue
            text = text[order]
            item = item[order]
            aligned = aligned[order]
            start = np.maximum(aligned - self._budgets[item], offsets[text])
            stop = np.minimum(
                aligned + self._sizes[item] + self._budgets[item], offsets[text + 1]
            )
            is_boundary = (
                (np.diff(text) != 0) | (np.diff(item) != 0) | (start[1:] > stop[:-1])
            )
            for low, high in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(text)]
            ):
                yield int(text[low]), int(item[low]), int(start[low]), int(
                    stop[high - 1]
                )


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    words_per_edit: int,
    min_words: int,
    block_bytes: int,
) -> DataFrame:
    """Return each document as a ``row`` struct with a ``leaks`` column."""
    if words_per_edit < 2 or min_words < 1:
        raise ValueError("words_per_edit must be at least 2, and min_words at least 1")
    leak_type = (
        f"array<struct<{', '.join(f'{name}: bigint' for name in _MATCH_FIELDS)}>>"
    )

    def match_block(block: DataFrame) -> Column:
        items = block.toArrow().to_pydict()
        index = PieceIndex(items["item_id"], items["text"], words_per_edit, min_words)
        # Unlike a plain broadcast, cloudpickle serializes the class along with the instance.
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(index)
        )
        return map_texts(
            "row.text", lambda: pickle.loads(broadcast_index.value).search, leak_type
        )

    rows = docs.select(struct("*").alias("row"))
    first_block, *other_blocks = _split_benchmark(benchmark, block_bytes)
    if not other_blocks:
        return rows.withColumn("leaks", match_block(first_block))

    # Scan separately for each block so that no task loads two indexes. Only the hits are
    # materialized, deduplicated by text digest.
    rows = rows.withColumn("digest", unhex(sha2("row.text", 256)))
    scans = (
        rows.select("digest", match_block(block).alias("hits"))
        for block in other_blocks
    )
    block_hits = [
        materialize(scan.where(array_size("hits") > 0).distinct()) for scan in scans
    ]
    all_hits = flatten(collect_list("hits")).alias("hits")
    hits_by_digest = reduce(DataFrame.union, block_hits).groupBy("digest").agg(all_hits)
    joined = join_by_group(rows, hits_by_digest, ["digest"], "row.doc_id", "left")
    leaks = concat(match_block(first_block), coalesce("hits", array().cast(leak_type)))
    return joined.select("row", leaks.alias("leaks"))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition distinct items into blocks of at most ``block_bytes`` plus one item."""
    items = benchmark.select(col("item_id").cast("long"), col("text").cast("binary"))
    items = items.dropna(subset="text").distinct()
    item_size = octet_length("text") + 8
    n_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        sizes = items.groupBy(block_id).agg(
            (F.sum(item_size) - F.max(item_size)).alias("size")
        )
        max_block_size = sizes.agg(F.max("size")).first()[0] or 0
        if max_block_size <= block_bytes:
            break
        n_blocks = n_blocks * max_block_size // block_bytes + 1
    return [items.where(block_id == i) for i in range(n_blocks)]


def _words(texts: list[bytes]) -> WordSpans:
    return WordSpans(
        [text if text.isascii() else _normalise_text(text) for text in texts],
        PUNCTUATION_TRANSLATION,
    )


def _normalise_text(text: bytes) -> bytes:
    normalised = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    if _NON_LATIN_CHAR.search(normalised):
        normalised = _UNSPACED_OR_SEPARATOR.sub(r" \1 ", normalised)
    return normalised.encode()
