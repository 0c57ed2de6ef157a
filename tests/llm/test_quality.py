"""Tests for pairwise quality ranking on held-out labels and for its quantile threshold."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyfit.llm import quality, queries
from tallyfit.llm.text_features import FEATURES, text_features
from tallyfit.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    generate_long_text,
    generate_text,
    write_corpus,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, quality int"
HIGH_QUALITY_ROWS = [(doc_id, generate_text(doc_id)) for doc_id in range(80)]
# Synthetic low-quality documents.
LOW_QUALITY_ROWS = [
    (doc_id, "### ".join(generate_words(doc_id, 120))) for doc_id in range(80, 100)
]


def create_partial_labels_df(spark, *extra_rows):
    return create_df(
        spark,
        [*((n, int(n < 80)) for n in range(0, 100, 2)), *extra_rows],
        LABELS_SCHEMA,
    )


def test_query_is_accurate_without_leaking_held_out_labels(
    spark, sample_dir, sample_documents, tmp_path
):
    labels = pq.read_table(table_path(sample_dir, "labels")).to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["quality"]))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    result = sorted(queries.quality_scores(spark, sample_dir).collect())
    assert len(result) == len(sample_documents)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    assert {row.doc_id for row in result if row.held_out} & set(
        true_labels
    ) == held_out_ids
    for label in (0, 1):
        class_rows = [
            row
            for row in result
            if row.doc_id in held_out_ids and true_labels[row.doc_id] == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) > 0.9

    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids))
        for doc_id, label in true_labels.items()
    ]
    rows_without_metadata = [
        (doc["doc_id"], doc["text"], None, None, None) for doc in sample_documents[::-1]
    ]
    modified_corpus_dir = write_corpus(
        tmp_path, documents=rows_without_metadata, labels=flipped_labels
    )
    assert (
        sorted(queries.quality_scores(spark, modified_corpus_dir).collect()) == result
    )


def test_weights_minimise_pairwise_loss(spark):
    texts = dict(HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS)
    rng = np.random.default_rng(0)
    pairs = [
        tuple(map(int, pair)) for pair in np.sort(rng.integers(100, size=(400, 2)))
    ]
    preferences = create_df(
        spark, [*pairs, (None, 1), (1, 999)], "winner_id bigint, loser_id bigint"
    )
    weights = quality.fit_ranker(
        create_documents_df(spark, texts.items()), preferences, penalty=0.01
    )
    features = text_features([texts[doc_id].encode() for doc_id in range(100)])
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    gradient = (
        -(differences.T / (1 + np.exp(differences @ weights))).mean(axis=1)
        + 0.01 * weights
    )
    assert weights.any() and gradient == pytest.approx(0, abs=1e-6)


def test_duplicate_preferences_do_not_affect_pair_sampling(spark):
    docs = create_documents_df(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS)
    pairs = [(n, 80 + n) for n in range(20)]
    baseline_weights, weights_with_duplicates = (
        quality.fit_ranker(
            docs, create_df(spark, rows, "winner_id bigint, loser_id bigint"), 20
        )
        for rows in (pairs, pairs * 1000)
    )
    assert baseline_weights.any() and weights_with_duplicates == pytest.approx(
        baseline_weights
    )


def test_filter_drops_low_quality_rows_and_leaves_others_unchanged(spark):
    valid_rows = [
        *HIGH_QUALITY_ROWS,
        HIGH_QUALITY_ROWS[0],
        (None, generate_text("no id")),
        (1, generate_text("an id twice")),
    ]
    labels = create_partial_labels_df(
        spark, (None, 0), (1, None), (3, 7), (5, 0), (5, 1), (0, 1), (999, 0)
    )
    docs = create_documents_df(spark, valid_rows + LOW_QUALITY_ROWS)
    filtered_df = quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, labels)
    )
    assert Counter(filtered_df.collect()) == Counter(
        create_documents_df(spark, valid_rows).collect()
    )


def test_reject_share_sets_fraction_of_all_documents_dropped(spark):
    docs = create_documents_df(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS)
    model = quality.fit_quality_model(
        docs, create_partial_labels_df(spark), reject_share=0.6
    )
    assert quality.filter_by_quality(docs, model).count() == pytest.approx(40, abs=2)


def test_edge_case_scores_are_bounded_and_deterministic(spark):
    texts = [*EDGE_CASE_TEXTS, generate_long_text(), *EDGE_CASE_TEXTS[::-1]]
    features = text_features([(text or "").encode() for text in texts])
    assert features.shape == (len(texts), len(FEATURES))
    assert features.min() >= 0 and features.max() <= 1
    model = quality.QualityModel(np.linspace(-3, 3, len(FEATURES)), 0.0)
    docs = create_documents_df(spark, enumerate(texts))
    scores = docs.select(quality.quality_score("text", model)).collect()
    assert scores == scores[::-1] and scores[0] == scores[1]
    assert all(0 < score < 1 for (score,) in scores)


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], [(1, 1), (2, 0)]), (HIGH_QUALITY_ROWS, []), (LOW_QUALITY_ROWS, [(80, 0)])],
)
def test_all_documents_pass_when_a_label_class_is_missing(spark, rows, labels):
    docs = create_documents_df(spark, rows)
    model = quality.fit_quality_model(docs, create_df(spark, labels, LABELS_SCHEMA))
    scores = quality.filter_by_quality(docs, model).select(
        quality.quality_score("text", model)
    )
    assert scores.collect() == [(1.0,)] * len(rows)
