"""Test that the studies match theoretical results on idealized, randomly generated data."""

from math import comb

import pytest
from pyspark.sql.functions import col, expr, when

from tallyfit.functions import linear
from tallyfit.functions.randomness import random_key, unit_interval
from tallyfit.operators import coins, sampling, studies


def random_coordinate(name, id_col):
    return (2 * unit_interval(random_key(1, name, id_col)) - 1).alias(name)


def generate_uniform_points(spark, n_runs, n_train, n_test):
    """Generate points uniformly distributed over [-1, 1] x [-1, 1]."""
    example_id = col("id")
    return spark.range(n_runs * (n_train + n_test)).select(
        example_id.alias("example_id"),
        (example_id % n_runs).alias("run_id"),
        when(example_id < n_runs * n_train, "train").otherwise("test").alias("phase"),
        random_coordinate("x1", example_id),
        random_coordinate("x2", example_id),
    )


def test_fair_coin_selection_bias_matches_theory(spark):
    tosses = spark.range(300 * 1_000 * 10).select(
        col("id").alias("toss_id"),
        expr("id div 10000").alias("series_id"),
        expr("id div 10").alias("coin_id"),
        (random_key(1, "toss", "id") > 0).alias("heads"),
    )
    summary = coins.selection_summary(
        coins.select_coins_per_series(coins.count_heads(tosses))
    ).first()
    tail_probs = [
        sum(comb(10, heads) for heads in range(k, 11)) / 1_024 for k in range(1, 11)
    ]
    assert summary.mean_min == pytest.approx(
        sum(p**1_000 for p in tail_probs) / 10, abs=0.012
    )
    assert (summary.mean_first, summary.mean_random) == pytest.approx(
        (0.5, 0.5), abs=0.04
    )


def test_noisy_circular_boundary_requires_quadratic_features(spark):
    points = generate_uniform_points(spark, 100, 1_000, 1_000)
    clean = points.withColumn("y", linear.ring_label().cast("double"))
    flipped = sampling.flip_labels(clean, ["run_id", "phase"], "example_id")
    noisy = flipped.withColumn("y", col("y_noisy"))
    assert 0.44 < studies.noisy_linear_study(noisy).first().avg_e_in < 0.53
    quadratic = studies.quadratic_study(noisy).first()
    assert 0.1 < quadratic.avg_e_out < 0.135
    # Asymptotic weights, derived by integrating over the square.
    assert quadratic[3:] == pytest.approx((-0.991, 0, 0, 0, 1.555, 1.555), abs=0.04)


def test_perceptron_error_scales_inversely_with_training_size(spark):
    line = linear.line_through(
        *(random_coordinate(name, "run_id") for name in ("px", "py", "qx", "qy"))
    )
    label = linear.sign(linear.score(linear.linear_design(), line)).cast("double")
    for n_train in (10, 100):
        points = generate_uniform_points(spark, 1_000, n_train, 200).withColumn(
            "y", label
        )
        cold_start, warm_start = (
            studies.average_perceptrons(
                studies.evaluate_perceptrons(points, warm_start=w)
            ).first()
            for w in (False, True)
        )
        assert 0.9 < cold_start.avg_test_error * n_train < 1.6
        assert warm_start.avg_updates < cold_start.avg_updates < 1.5 * n_train
