"""Test bottom-k sketches against exact shingle sets."""

from itertools import product

import pytest
from pyspark.sql.functions import lit

from tallyfit.llm import fingerprints
from tallyfit.llm.fingerprints import compute_sketch
from tallyfit.llm.words import WordSpans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    generate_long_text,
    shingles,
)
from tests.support import create_df


def compute_similarities(spark, pairs, k):
    pairs_df = create_df(spark, pairs, "a string, b string")
    return pairs_df.select(
        "a",
        "b",
        fingerprints.estimate_jaccard(
            compute_sketch("a", k), compute_sketch("b", k), k
        ),
        fingerprints.estimate_containment(
            compute_sketch("a", k), compute_sketch("b", k), k
        ),
        fingerprints.estimate_distinct_shingles(compute_sketch("a", k), k),
    ).collect()


def test_estimates_are_exact_when_sketches_hold_all_shingles(spark):
    for a, b, jaccard, containment, count in compute_similarities(
        spark, product(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), 64
    ):
        left = set(shingles(a, 5))
        right = set(shingles(b, 5))
        assert jaccard == (len(left & right) / len(left | right) if left | right else 1)
        assert containment == (len(left & right) / len(left) if left else 1)
        assert count == len(left)


def test_long_text_estimates_are_within_tolerance(spark):
    words = generate_words(1, 9000)
    spans = [(0, 3000), (0, 6000), (1500, 4500), (3000, 9000), (10, 3000)]
    texts = [" ".join(words[start:end]) for start, end in spans]
    pairs = [*product(texts, texts), (generate_long_text(), generate_long_text())]
    for a, b, jaccard, containment, count in compute_similarities(spark, pairs, 512):
        left = set(shingles(a, 5))
        right = set(shingles(b, 5))
        assert jaccard == pytest.approx(len(left & right) / len(left | right), abs=0.07)
        assert containment == pytest.approx(len(left & right) / len(left), abs=0.1)
        assert count == pytest.approx(len(left), rel=0.15)


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = generate_words(2, 2000)
    # Chunks overlap by four words so that no shingle is lost at a chunk boundary.
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 2000, 100)
    ]
    rows = [*chunks, *chunks[:3], (2, " ".join(words)), (None, None), (None, "")]
    sketches = create_documents_df(spark, rows).withColumn(
        "sketch", compute_sketch("text")
    )
    merged = dict(fingerprints.merge_sketches_by_group(sketches, ["doc_id"]).collect())
    assert merged[1] == merged[2] and len(merged[1]) == fingerprints.SKETCH_SIZE
    assert merged[None] == []

    partial_sketches = [
        compute_sketch(lit(" ".join(half))) for half in (words[:1004], words[1000:])
    ]
    assert (
        spark.range(1).select(fingerprints.merge_sketches(*partial_sketches)).first()[0]
        == merged[2]
    )


def test_sketch_is_independent_of_other_rows(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    docs = create_documents_df(spark, rows + rows[::-1])
    result = docs.select(
        "doc_id", fingerprints.as_hex(compute_sketch("text"))
    ).collect()
    assert len(result) == 2 * len(rows) and len(set(result)) == len(rows)
    assert dict(result)[0] == "" and len(dict(result)[3]) == 16


def test_containment_is_null_for_disjoint_hash_ranges_or_null_sketch(spark):
    sketches = create_df(
        spark, [([9], [1, 2]), (None, [1])], "a array<bigint>, b array<bigint>"
    )
    assert sketches.select(
        fingerprints.estimate_containment("a", "b", 2)
    ).collect() == [(None,), (None,)]


def test_word_hash_depends_on_every_byte():
    words = {
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(30)
        for suffix_len in range(30)
    }
    words |= {b"a" + b"\x00" * count for count in range(20)}
    assert len(set(WordSpans(sorted(words)).hashes())) == len(words)


def test_empty_input_returns_no_rows(spark):
    sketches = create_documents_df(spark, []).withColumn(
        "sketch", compute_sketch("text")
    )
    assert fingerprints.merge_sketches_by_group(sketches, ["doc_id"]).collect() == []
