"""Tests for random sampling: exact sizes, uniformity and independence from partitioning."""

from collections import Counter
from math import sqrt
from statistics import fmean, pstdev, pvariance

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallyfit.operators import coins, sampling
from tallyfit.plans import points, statistics, statistics_sql
from tallyfit.session import temporary_settings
from tests.conftest import LARGE_DATA_CONF
from tests.support import as_tuples, assert_same_rows, read_rows, run_sql

QUERIES = [
    points.flip_labels,
    points.holdout_split,
    points.sample_exact,
    points.shuffle_rank,
    statistics.group_picks,
    statistics.group_random_pick,
    statistics.selection_bias_job,
    statistics.selection_summary,
]


def create_skewed_df(spark, n=6_000):
    group = when(col("id") % 3 > 0, col("id") % 200)
    return spark.range(n).withColumns({"group": group, "y": lit(1.0)})


@pytest.mark.parametrize(
    "choose",
    [
        lambda df: sampling.shuffle_rank(df, ["group"], "id", n_epochs=2),
        lambda df: sampling.flip_labels(df, ["group"], "id"),
        lambda df: sampling.flip_labels(df, [], "id"),
        lambda df: sampling.sample_exact(df, "id"),
        lambda df: sampling.holdout_split(df, "id"),
    ],
)
def test_sampling_is_invariant_to_repartitioning_and_skew_handling(spark, choose):
    expected = choose(create_skewed_df(spark)).collect()
    with temporary_settings(spark, LARGE_DATA_CONF):
        assert_same_rows(choose(create_skewed_df(spark).repartition(5)), expected)


@pytest.mark.parametrize(
    ("n", "percent", "size"),
    [
        (0, 10, 0),
        (9, 10, 0),
        (10, 10, 1),
        (25, 10, 2),
        (100, 29, 29),
        (7, 100, 7),
        (50_000, 10, 5_000),
    ],
)
def test_sample_size_and_flipped_label_count_are_exact(spark, n, percent, size):
    df = create_skewed_df(spark, n)
    sampled_ids = [row.id for row in sampling.sample_exact(df, "id", percent).collect()]
    assert len(sampled_ids) == len(set(sampled_ids)) == size
    assert sampling.flip_labels(df, [], "id", percent).where("flipped").count() == size


def test_rejects_invalid_percent_and_train_share(spark):
    df = create_skewed_df(spark)
    with pytest.raises(ValueError, match="percent"):
        sampling.sample_exact(df, "id", percent=0.1)
    with pytest.raises(ValueError, match="percent"):
        sampling.flip_labels(df, [], "id", percent=101)
    with pytest.raises(ValueError, match="train_share"):
        sampling.holdout_split(df, "id", train_share=70)


def test_stratified_sample_sizes_are_exact(spark):
    df = spark.range(3_019).withColumn("stratum", when(col("id") >= 19, False))
    sizes = sampling.sample_exact(df, "id", by=["stratum"]).groupBy("stratum").count()
    assert_same_rows(sizes, [(None, 1), (False, 300)])


def test_different_seeds_produce_different_samples(spark):
    samples = (
        sampling.sample_exact(spark.range(1_000), "id", seed=seed) for seed in (1, 2)
    )
    first, second = (set(sample.collect()) for sample in samples)
    assert len(first & second) < 30


def test_sample_exact(result_of, data_dir):
    rows_by_id = {
        row["example_id"]: row for row in read_rows(data_dir, "line_examples")
    }
    sample = result_of(points.sample_exact).collect()
    sampled_ids = {row.example_id for row in sample}
    assert len(sampled_ids) == len(rows_by_id) // 10
    assert_same_rows(
        sample,
        [tuple(rows_by_id[example_id].values())[:6] for example_id in sampled_ids],
    )
    lower_half_ids = sorted(rows_by_id)[: len(rows_by_id) // 2]
    n_lower_sampled = len(sampled_ids.intersection(lower_half_ids))
    assert (
        abs(n_lower_sampled - len(lower_half_ids) / 10)
        <= 1.5 * sqrt(len(lower_half_ids)) + 3
    )


def test_flip_labels(result_of, data_dir):
    labelled = [
        row for row in read_rows(data_dir, "line_examples") if row["y"] in (1, -1)
    ]
    result = result_of(points.flip_labels).collect()
    columns = ("example_id", "run_id", "phase", "y")
    assert_same_rows(
        [row[:4] for row in result], [[row[c] for c in columns] for row in labelled]
    )
    assert all(row.y_noisy == (-row.y if row.flipped else row.y) for row in result)
    group_sizes = Counter((row.run_id, row.phase) for row in result)
    flip_counts = Counter((row.run_id, row.phase) for row in result if row.flipped)
    assert all(flip_counts[group] == size // 10 for group, size in group_sizes.items())


def test_shuffle_rank(result_of, data_dir):
    ranks_pdf = result_of(points.shuffle_rank).toArrow().to_pandas()
    assert len(ranks_pdf) == 2 * len(read_rows(data_dir, "line_examples"))
    for _, run_pdf in ranks_pdf.groupby("run_id"):
        epoch_ranks = run_pdf.pivot(index="example_id", columns="epoch", values="place")
        id_ranks = list(range(1, len(epoch_ranks) + 1))
        assert sorted(epoch_ranks[1]) == sorted(epoch_ranks[2]) == id_ranks
        if len(epoch_ranks) >= 100:
            correlations = np.corrcoef([id_ranks, epoch_ranks[1], epoch_ranks[2]])[
                np.triu_indices(3, 1)
            ]
            assert max(abs(correlations)) <= 6 / sqrt(len(epoch_ranks))


def test_holdout_split(result_of, data_dir):
    split_df = result_of(points.holdout_split)
    phase_counts = Counter(row.new_phase for row in split_df.collect())
    n = split_df.count()
    assert phase_counts["train"] + phase_counts["test"] == len(
        read_rows(data_dir, "ring_examples")
    )
    assert abs(phase_counts["train"] - 0.7 * n) <= 5 * sqrt(0.21 * n) + 3


def test_holdout_assignment_is_stable_as_table_grows(spark):
    small, large = (
        set(sampling.holdout_split(spark.range(n), "id").collect()) for n in (300, 900)
    )
    assert small < large


def test_group_picks_and_selection_summary(result_of, data_dir):
    rates_by_series = {}
    for series_id, coin, _, _, rate in as_tuples(
        run_sql(statistics_sql.SUCCESS_RATES, data_dir)
    ):
        rates_by_series.setdefault(series_id, {})[coin] = rate
    random_coins = {
        row[0]: row[1] for row in result_of(statistics.group_random_pick).collect()
    }
    expected = []
    for key, rates in rates_by_series.items():
        selected_coins = (
            min(rates),
            min(rates, key=lambda coin: (rates[coin], coin)),
            random_coins[key],
        )
        coins_and_rates = (
            value for coin in selected_coins for value in (coin, rates[coin])
        )
        expected.append((key, len(rates), *coins_and_rates))
    assert_same_rows(result_of(statistics.group_picks), expected)

    rate_columns = [[row[index] for row in expected] for index in (3, 5, 7)]
    summary_stats = [
        f(rates) if rates else None for rates in rate_columns for f in (fmean, pstdev)
    ]
    assert_same_rows(
        result_of(statistics.selection_summary),
        [(len(rates_by_series), *summary_stats)],
    )
    assert_same_rows(
        result_of(statistics.selection_bias_job),
        [(len(rates_by_series), *summary_stats)],
    )

    expected_total = sum(fmean(rates.values()) for rates in rates_by_series.values())
    stddev = sqrt(sum(pvariance(rates.values()) for rates in rates_by_series.values()))
    assert abs(sum(rate_columns[2]) - expected_total) <= 5 * stddev


def test_random_coin_selection_is_uniform(spark):
    rates = spark.range(12_000).selectExpr(
        "id div 4 series_id", "id % 4 coin_id", "0.5D rate"
    )
    selection_counts = Counter(
        row.random_coin for row in coins.select_coins_per_series(rates).collect()
    )
    assert all(abs(selection_counts[coin] - 750) < 120 for coin in range(4))
