"""Unit tests on small inputs with hand-computed expected results."""

import sys
from itertools import product
from math import nan, sqrt

import pytest
from pyspark.sql.functions import col

from tallyfit.functions import linear
from tallyfit.functions.text import WHITE_SPACE
from tallyfit.operators import (
    agreement,
    chances,
    coins,
    distributions,
    model_audit,
    scoring,
    words,
)
from tests import awkward
from tests.support import assert_same_rows, create_df

COINS_SCHEMA = "series_id bigint, coin_id bigint, n bigint, n_heads bigint"


def create_coins_df(spark, rows):
    return create_df(spark, rows, COINS_SCHEMA).withColumn(
        "rate", col("n_heads") / col("n")
    )


def test_whitespace_matches_python_isspace():
    assert list(WHITE_SPACE) == [
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    ]


def test_tokenize_and_count_initials(spark):
    lines_df = create_df(spark, [(line,) for line in awkward.TEXT[:5]], "line string")
    tokens = [row.word for row in words.tokenize(lines_df).collect()]
    assert tokens == "John s caf ber fast h o gar ons SUM a Many many Users".split()
    assert_same_rows(
        words.count_initials(lines_df), zip("acfghjmsu", [1, 1, 1, 1, 1, 1, 2, 2, 1])
    )
    assert_same_rows(words.count_initials(lines_df, letters="Oz"), [("o", 2)])


def test_hypotheses_score_equally_over_all_possible_targets(spark):
    rows = [("a", [1, 1, 1]), ("b", [0, 0, 0]), ("c", [0, 0, 1]), ("d", [1, 1, 0])]
    hypotheses_df = create_df(spark, rows, "hypothesis string, labels array<int>")
    targets_df = create_df(
        spark, enumerate(product([0, 1], repeat=3)), "target_id int, labels array<int>"
    )
    histogram_df = agreement.agreement_histogram(hypotheses_df, targets_df)
    expected = [
        (name, *bucket) for name in "abcd" for bucket in enumerate([1, 3, 3, 1])
    ]
    assert_same_rows(histogram_df, expected)
    assert_same_rows(
        agreement.agreement_scores(histogram_df), [(name, 8, 12) for name in "abcd"]
    )

    histogram_df = agreement.agreement_histogram(
        hypotheses_df, targets_df.where("target_id >= 6")
    )
    assert_same_rows(
        agreement.agreement_scores(histogram_df), zip("abcd", [2] * 4, [5, 1, 1, 5])
    )


def test_conditional_probability_for_two_bag_problem(spark):
    outcomes = [(True, True), (True, True), (True, False), (False, True)]
    draws_df = create_df(spark, outcomes, "a boolean, b boolean")
    assert_same_rows(
        chances.conditional_probability(draws_df, "a", "b"), [(4, 3 / 4, 1 / 2, 2 / 3)]
    )


def test_zero_hit_probability(spark):
    draws_df = spark.range(20).select((col("id") < 11).alias("hit"))
    expected = [(20, 0.55, 3.405062892e-4, 0.2886311978)]
    assert_same_rows(chances.zero_hit_probability(draws_df, "hit"), expected)
    high_hit_rate_df = spark.range(1_000).select((col("id") > 0).alias("hit"))
    low_probability_df = chances.zero_hit_probability(high_hit_rate_df, "hit")
    assert_same_rows(low_probability_df, [(1_000, 0.999, 1e-30, 1e-27)], tolerance=0.0)


def test_summary_and_hoeffding_bound_for_first_and_min_coins(spark):
    head_counts = {1: [5, 2, 8], 2: [4, 4, 6]}
    rates_df = create_coins_df(
        spark,
        [(s, c, 10, h) for s in head_counts for c, h in enumerate(head_counts[s])],
    )
    summary = coins.selection_summary(coins.select_coins_per_series(rates_df)).first()
    assert summary[:5] == pytest.approx((2, 0.45, 0.05, 0.3, 0.1))
    hoeffding_df = coins.hoeffding_check(coins.build_coin_sets(rates_df), [25])
    expected = [
        ("first", 0.0, 0.573010),
        ("min", 0.5, 0.573010),
        ("all", 1 / 3, 0.573010),
    ]
    assert_same_rows(
        hoeffding_df.select("pick", "observed", "bound"), expected, rel=1e-6
    )


def test_most_deviant_coin_resolves_differences_beyond_double_precision(spark):
    n = 4 * 10**16
    rates_df = create_coins_df(spark, [(1, 1, n, n), (1, 2, n + 1, 0)])
    assert coins.most_deviant_coin(rates_df).first().coin_id == 2


def test_histogram_and_normal_curve(spark):
    values_df = create_df(
        spark, [(v,) for v in (0.0, 1.0, 2.0, 3.0, 4.0, None, nan)], "value double"
    )
    histogram_df = distributions.density_histogram(values_df, "value", [], bins=2)
    assert_same_rows(histogram_df, [(0, 0.0, 2.0, 2, 0.2), (1, 2.0, 4.0, 3, 0.3)])
    curve_df = distributions.normal_fit_curve(values_df, "value", [], points=3).drop(
        "density"
    )
    assert_same_rows(
        curve_df, [(i, 2.0, sqrt(2), x) for i, x in enumerate([-0.2, 2.0, 4.2])]
    )


def test_constant_values_fall_in_middle_bin_and_have_null_fitted_density(spark):
    values_df = create_df(spark, [(None, 2.0)] * 2, "key string, value double")
    histogram_rows = (
        distributions.density_histogram(values_df, "value", ["key"])
        .orderBy("bin")
        .collect()
    )
    assert [row.n for row in histogram_rows] == [0] * 5 + [2] + [0] * 5
    assert (
        histogram_rows[0].lower_edge,
        histogram_rows[-1].upper_edge,
    ) == pytest.approx((1.5, 2.5))
    curve_df = distributions.normal_fit_curve(values_df, "value", ["key"])
    assert_same_rows(curve_df.select("sigma", "density").distinct(), [(0.0, None)])


@pytest.mark.parametrize(("flip_every", "error"), [(10, 0.26), (2, 0.5)])
def test_observed_error_rate_includes_label_noise(spark, flip_every, error):
    labels = [1.0 if i % flip_every else -1.0 for i in range(50)]
    rows = [(i, 1, -1.0 if i < 10 else 1.0, 1.0, y) for i, y in enumerate(labels)]
    points_df = create_df(
        spark, rows, "example_id int, run_id int, x1 double, x2 double, y double"
    )
    model_df, ground_truth_df = (
        create_df(spark, [(1, *weights)], "run_id int, w0 double, w1 double, w2 double")
        for weights in [(0.0, 1.0, 0.0), (0.0, 0.0, 1.0)]
    )
    expected = [(1, 50, 0.2, 1 - 1 / flip_every, error, error)]
    assert_same_rows(
        model_audit.noisy_error_rate(points_df, model_df, ground_truth_df), expected
    )


@pytest.mark.parametrize("weights", [(0.0, 0.0, 0.0), (0.0, 1e300, -1e300)])
def test_zero_and_overflowed_scores_count_as_errors_for_both_classes(spark, weights):
    rows = [(1e300, 1e300, 1.0), (1e300, 1e300, -1.0)]
    points_df = create_df(spark, rows, "x1 double, x2 double, y double")
    predictions_df = scoring.predict(points_df, linear.linear_design(), weights)
    assert [row.prediction for row in predictions_df.collect()] == [0, 0]
    assert_same_rows(scoring.count_errors(predictions_df, []), [(2, 2, 1.0)])
