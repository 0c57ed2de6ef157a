"""Bottom-k sketches of word shingles (Broder 1997; Beyer et al. 2007).

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes, each in [0, 2**63).
It is a uniform sample of the text's shingles, and sampling is consistent across texts, so sketches
can be compared and merged without the original texts. Every function that takes a sketch must use
the ``k`` it was built with. A sketch with fewer than ``k`` hashes is complete, and estimates from
complete sketches are exact. A null sketch gives a null estimate.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    named_struct,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tallyfit.llm.batches import to_list_array, map_texts
from tallyfit.llm.expressions import let
from tallyfit.llm.words import WordSpans, ngram_hashes, mix64
from tallyfit.operators.ranking import top_k_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def compute_sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null, empty or blank text gives an empty sketch.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "a sketch needs k of at least 2 and shingles of at least one word"
        )
    return map_texts(
        text,
        lambda: partial(_compute_sketches, k=k, width=shingle_words),
        "array<bigint>",
    )


def merge_sketches(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Merge two sketches. The result is identical to sketching the union of their shingles."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by_group(
    sketches: DataFrame, by: Sequence[str], column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in each group, such as the chapters of a book or all texts of a source.

    Returns the columns ``by`` and ``column``. Null sketches count as empty, and null keys form
    their own group. Deduplicating by group and hash spreads a hot key across all tasks, and each
    task then emits at most ``k`` hashes per group.
    """
    hashes = sketches.select(
        struct(*by).alias("key"), explode_outer(column).alias("hash")
    )
    bottom_k = top_k_per_group(hashes.distinct(), ["key"], [asc_nulls_last("hash")], k)
    merged = bottom_k.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("merged")
    )
    return merged.select("key.*", col("merged").alias(column))


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
    left_sample = _comparable_hashes(left, right, k)
    right_sample = _comparable_hashes(right, left, k)
    union_size = array_size(array_union(left_sample, right_sample))
    return when(union_size == 0, 1.0).otherwise(
        _intersection_size(left, right) / union_size
    )


def estimate_containment(
    part: Column | str, whole: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``part`` also in ``whole``; 1 if ``part`` is empty.

    Returns null if ``whole`` is so much larger that every hash in ``part`` exceeds its k-th hash.
    """
    ratio = try_divide(
        _intersection_size(part, whole), array_size(_comparable_hashes(part, whole, k))
    )
    return when(array_size(part) == 0, 1.0).otherwise(ratio)


def estimate_distinct_shingles(hashes: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count, unbiased with relative error about ``1 / sqrt(k)``."""
    sampling_rate = (get(hashes, k - 1).cast("double") + 1) / float(_MAX_HASH)
    return coalesce((k - 1) / sampling_rate, array_size(hashes).cast("double"))


def as_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 lowercase hexadecimal digits per hash."""
    return lower(array_join(transform(hashes, lambda x: lpad(F.hex(x), 16, "0")), ""))


def _intersection_size(left: Column | str, right: Column | str) -> Column:
    return array_size(array_intersect(left, right))


def _comparable_hashes(hashes: Column | str, other: Column | str, k: int) -> Column:
    """Return the hashes up to the k-th hash of ``other``, or all if ``other`` is complete."""
    threshold = coalesce(get(other, k - 1), lit(_MAX_HASH))
    bindings = named_struct(lit("hashes"), hashes, lit("reach"), threshold)
    return let(
        bindings,
        lambda bound: F.filter(bound.hashes, lambda value: value <= bound.reach),
    )


def _compute_sketches(texts: list[bytes], k: int, width: int) -> pa.Array:
    words = WordSpans(texts)
    word_hashes = words.hashes()
    shingles = _shingle_hashes(word_hashes, width)
    sketches = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < width:
            sketches.append(
                _shingle_hashes(word_hashes[start:end], max(end - start, 1))
            )
        else:
            sorted_hashes = np.sort(shingles[start : end - width + 1])
            sketches.append(sorted_hashes[np.diff(sorted_hashes, prepend=-1) != 0][:k])
    return to_list_array(np.concatenate(sketches), [len(hashes) for hashes in sketches])


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    return (mix64(ngram_hashes(word_hashes, width)) >> np.uint64(1)).view(np.int64)
