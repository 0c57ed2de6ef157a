"""Scalability tests: balanced partitions, minimal shuffles, column pruning and predicate pushdown."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tallyfit.operators import model_audit, sampling, skew
from tallyfit.plans import baskets, models, points, statistics, studies, text
from tallyfit.session import temporary_settings
from tallyfit.sources import scratch
from tests.conftest import LARGE_DATA_CONF
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    measure_input_rows,
)

N_ROWS = 30_000


@pytest.fixture
def many_tasks(spark):
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, LARGE_DATA_CONF | settings):
        yield


def create_skewed_df(spark, hot_key):
    """Create a DataFrame in which a third of the rows share the hot key."""
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 1_000 + 1)
    return spark.range(N_ROWS).withColumn("key", key)


def get_max_partition_rows(df):
    """Return the largest partition's row count. Collects all columns so no work is optimised away."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values())


@pytest.mark.parametrize("hot_key", [0, None])
def test_skew_join_spreads_hot_key_across_partitions(spark, many_tasks, hot_key):
    df = create_skewed_df(spark, hot_key)
    join_key = (
        when(col("id") > 0, col("id")).otherwise(hot_key).cast("int").alias("key")
    )
    lookup_df = spark.range(900).select(join_key, (col("id") * 2).alias("value"))
    for how in ("inner", "left", "left_semi", "left_anti"):
        joined_df = skew.join_by_group(df, lookup_df, ["key"], "id", how)
        assert_same_rows(joined_df, skew.null_safe_join(df, lookup_df, ["key"], how))
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert get_max_partition_rows(joined_df) < N_ROWS / 10
    assert (
        get_max_partition_rows(skew.null_safe_join(df, lookup_df, ["key"]))
        >= N_ROWS / 3
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_ranking_spreads_skewed_group_across_partitions(spark, many_tasks, by):
    assert (
        get_max_partition_rows(
            sampling.shuffle_rank(create_skewed_df(spark, 0), by, "id")
        )
        < N_ROWS / 10
    )


def test_shuffle_task_count_scales_with_data_size(spark, many_tasks):
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "64MB"}):
        assert skew.task_count_for_bytes(spark, 0) == skew.task_count(spark)
        assert skew.task_count_for_bytes(spark, 1 << 40) == 16_384


def test_balanced_groups_are_not_salted(spark, many_tasks):
    df = spark.range(N_ROWS).withColumn("key", col("id") % 1_000)
    assert skew.salt_bucket_counts(df, ["key"]) is None


def test_split_by_group_size_uses_exact_counts(spark):
    small_df, large_df = skew.split_by_group_size(
        create_skewed_df(spark, None), ["key"], N_ROWS // 3 - 1, "id"
    )
    assert (small_df.count(), large_df.count()) == (2 * N_ROWS // 3, N_ROWS // 3)
    assert (
        skew.split_by_group_size(
            create_skewed_df(spark, None), ["key"], N_ROWS // 3, "id"
        )[1]
        is None
    )


def test_small_lookup_is_broadcast_without_shuffle(spark):
    lookup_df = spark.range(10).withColumnRenamed("id", "key")
    plan = get_physical_plan(
        skew.join_by_group(create_skewed_df(spark, 0), lookup_df, ["key"], "id")
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_large_highly_compressed_lookup_is_not_broadcast(spark):
    lookup_df = scratch.materialize(
        spark.range(5_000_000).select((col("id") % 2).alias("key"))
    )
    joined_df = skew.join_by_group(
        spark.range(2, 9).toDF("key"), lookup_df, ["key"], "key", "left"
    )
    assert skew.is_small(lookup_df) and len(joined_df.collect()) == 7
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_missing_shared_folder_raises_even_for_small_tables(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset")
    monkeypatch.setattr(scratch, "is_local", lambda spark: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        skew.join_by_group(spark.range(3), spark.range(3), ["id"], "id")


def test_agreement_handles_multiple_blocks_and_many_identical_models(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(-2, 3, (50, 2)) * 1.0
    weights = rng.integers(-1, 2, (40, 3)) * 1.0
    points_df = create_df(
        spark, zip(range(50), *x.T), "example_id bigint, x1 double, x2 double"
    )
    schema = "model_id bigint, w0 double, w1 double, w2 double"
    models_df = create_df(spark, zip(range(40), *weights.T), schema)
    points_df, models_df = (
        df.withColumn("run_id", lit(1)) for df in (points_df, models_df)
    )
    signs = np.sign(weights[:, :1] + weights[:, 1:] @ x.T)
    expected = [
        (a, b, 1, 50, sum(signs[a] == signs[b])) for a, b in combinations(range(40), 2)
    ]
    actual = model_audit.model_agreement(points_df, models_df, block_size=4).drop(
        "agreement"
    )
    assert sorted(actual.collect()) == expected

    ids = explode(sequence(lit(1), lit(4_000)))
    pairs_df = model_audit.model_agreement(
        points_df, models_df.limit(1).withColumn("model_id", ids)
    )
    assert tuple(pairs_df.agg(count("*"), F.min("agreement")).first()) == (
        7_998_000,
        1.0,
    )


def test_agreement_scores_points_once_when_models_are_not_broadcast(spark, as_if_large):
    columns = ("id AS example_id", "id % 5 AS run_id", "sin(id) AS x1", "cos(id) AS x2")
    points_df = scratch.materialize(spark.range(N_ROWS).selectExpr(*columns))
    models_df = spark.range(15).selectExpr(
        "id AS model_id",
        "id % 5 AS run_id",
        "0.1D AS w0",
        "sin(id) AS w1",
        "cos(id) AS w2",
    )
    actual, n_read = measure_input_rows(
        spark, lambda: model_audit.model_agreement(points_df, models_df).collect()
    )
    assert [row.n for row in actual] == [N_ROWS // 5] * 15
    # Expect two scans: one to estimate run sizes from a sample and one to score the points.
    assert n_read < 3 * N_ROWS


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_agreement_counts_null_run_ids_and_duplicate_rows(spark, settings):
    runs_and_x1 = [(None, 1.0), (None, 1.0), (None, 0.0), (1, -1.0), (2, 1.0), (4, 1.0)]
    schema = "example_id bigint, run_id bigint, x1 double, x2 double"
    points_df = create_df(spark, [(7, run, x1, 0.0) for run, x1 in runs_and_x1], schema)
    models_by_run = {
        None: [(1, 1.0), (2, -1.0)],
        1: [(3, 1.0), (3, 1.0), (4, 0.0)],
        2: [(5, 1.0)],
        3: [(6, 1.0), (7, 2.0)],
    }
    rows = [
        (model_id, run, 0.0, w1, 0.0)
        for run, run_models in models_by_run.items()
        for model_id, w1 in run_models
    ]
    models_df = create_df(
        spark, rows, "model_id bigint, run_id bigint, w0 double, w1 double, w2 double"
    )
    expected = [(1, 2, None, 3, 1, 1 / 3), (3, 4, 1, 1, 0, 0.0), (3, 4, 1, 1, 0, 0.0)]
    with temporary_settings(spark, settings):
        assert_same_rows(model_audit.model_agreement(points_df, models_df), expected)


@pytest.mark.parametrize(
    "query",
    [
        text.word_counts,
        text.top_words_by_initial,
        baskets.pair_counts,
        baskets.item_partners,
        points.flip_labels,
        points.sample_exact,
        models.classification_error,
        models.model_agreement,
        statistics.best_hypothesis,
        statistics.density_histogram,
    ],
    ids=lambda query: query.__name__,
)
def test_counting_and_scoring_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("query", [baskets.top_pairs_by_shop, baskets.item_partners])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(query(spark, sample_dir))
    )


def test_scans_prune_columns_and_push_down_phase_filter(spark, sample_dir, monkeypatch):
    # Skip materializing the models so that their scan also appears in the final plan.
    monkeypatch.setattr(skew, "materialize", lambda df: df)
    assert "ReadSchema: struct<text:string>" in get_physical_plan(
        text.word_counts(spark, sample_dir)
    )
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(studies.evaluate_least_squares(spark, sample_dir))
    assert "EqualTo(phase,train)" in plan
    assert "logged_at" not in plan
