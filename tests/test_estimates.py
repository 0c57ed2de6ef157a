"""Test that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tallyfit.functions.probability import hoeffding_sample_size
from tallyfit.operators import examples, model_audit
from tallyfit.plans import (
    baskets,
    baskets_sql,
    models,
    models_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from tallyfit.sources.tables import read_table
from tests.support import as_tuples, assert_same_rows, run_sql

QUERIES = [
    baskets.approx_distinct_pairs,
    baskets.approx_frequent_pairs,
    models.approx_margin_quantiles,
    models.sampled_error_estimate,
    streams.stream_frequent_words,
    text.approx_vocabulary,
]


def assert_estimates(result, sql, data_dir):
    """Assert that approximate distinct counts are within 5% or 3 of the exact SQL result.

    Each row holds a key, a count that must match exactly, and two approximate distinct counts.
    """
    exact = {key: counts for key, *counts in as_tuples(run_sql(sql, data_dir))}
    rows = result.collect()
    assert len(rows) == len(exact)
    for key, count, *estimates in rows:
        assert count == exact[key][0]
        for estimate, expected in zip(estimates, exact[key][1:], strict=True):
            assert estimate == pytest.approx(expected, rel=0.05, abs=min(expected, 3))


def test_approx_vocabulary(result_of, data_dir):
    assert_estimates(
        result_of(text.approx_vocabulary), text_sql.EXACT_VOCABULARY, data_dir
    )


def test_approx_distinct_pairs(result_of, data_dir):
    result = result_of(baskets.approx_distinct_pairs)
    assert_estimates(result, baskets_sql.EXACT_DISTINCT_PAIRS, data_dir)


def test_approx_frequent_pairs_match_exact_counts(result_of, data_dir):
    counts = as_tuples(run_sql(baskets_sql.PAIR_COUNTS, data_dir))
    total = sum(n for *_, n in counts)
    expected = [(a, b, n, total) for a, b, n in counts if n * 2_500 >= total]
    assert_same_rows(result_of(baskets.approx_frequent_pairs), expected)


def test_stream_frequent_words(result_of, data_dir):
    counts = {
        word: n for word, n, *_ in as_tuples(run_sql(streams_sql.WORD_TOTALS, data_dir))
    }
    total = sum(counts.values())
    rows = result_of(streams.stream_frequent_words).collect()
    assert {word for word, n in counts.items() if n >= 0.002 * total} <= {
        row.word for row in rows
    }
    for word, n_estimate, n_words in rows:
        assert n_words == total
        assert counts[word] >= 0.001 * total
        assert 0 <= counts[word] - n_estimate <= 0.00025 * total


def test_approx_margin_quantiles(result_of, data_dir):
    margins = dict(as_tuples(run_sql(models_sql.SORTED_MARGINS, data_dir)))
    rows = result_of(models.approx_margin_quantiles).collect()
    assert len(rows) == 7 * len(margins)
    for phase, pct, n, margin in rows:
        assert n == len(margins[phase])
        min_rank = bisect_left(margins[phase], margin - 1e-12) + 1
        max_rank = bisect_right(margins[phase], margin + 1e-12)
        rank_tolerance = 0.001 * n + 1
        assert min_rank <= max_rank
        assert min_rank - rank_tolerance <= n * pct / 100 <= max_rank + rank_tolerance


def test_sampled_error_estimate(result_of, data_dir):
    exact = as_tuples(run_sql(models_sql.POOLED_ERRORS, data_dir))
    assert all(n <= hoeffding_sample_size(0.02, 1e-6) == 18_136 for _, n, _ in exact)
    expected = [(phase, n, n, error) for phase, n, error in exact]
    assert_same_rows(result_of(models.sampled_error_estimate), expected)


def test_subsample_has_expected_size_and_accuracy(spark, sample_dir):
    points = examples.filter_labelled_points(
        read_table(spark, sample_dir, "line_examples")
    )
    latest_models = examples.get_latest_models(
        read_table(spark, sample_dir, "stored_models")
    )
    estimates = model_audit.estimate_error(
        points, latest_models, epsilon=0.06
    ).collect()
    exact = as_tuples(run_sql(models_sql.POOLED_ERRORS, sample_dir))
    expected = [
        (phase, n, hoeffding_sample_size(0.06, 1e-6), error)
        for phase, n, error in exact
    ]
    assert_same_rows(estimates, expected, tolerance=0.06)
    assert_same_rows(
        model_audit.estimate_error(points.repartition(3), latest_models, 0.06),
        estimates,
    )
