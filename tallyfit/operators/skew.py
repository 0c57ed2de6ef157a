"""Partition sizing, salting and join helpers for skewed data.

These helpers only affect how rows are distributed across tasks, never the query results.
Null keys are treated as a regular group throughout.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyfit.sources.scratch import materialize, shared_folder

# Groups with fewer rows than this setting are never worth salting.
MIN_SLICE_ROWS_SETTING = "spark.tallyfit.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 50_000

_SLICES_PER_TASK = 4
# Cap on the size-based shuffle partition count. Only the session config can exceed it.
_MAX_TASKS_BY_SIZE = 100_000
_MAX_HOT_GROUPS = 10_000
_SAMPLED_ROWS_PER_SLICE = 200
_SAMPLED_ROWS_AT_LIMIT = 32

# The lower bound is Spark's minimum file split size. The upper bound is the typical maximum
# size of a Parquet row group, which is not splittable.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20

# Fixed in-memory size of each value, excluding any variable-length data.
_SLOT_BYTES = 8


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count_for_bytes(spark: SparkSession, n_bytes: int) -> int:
    """``task_count``, or more if a task would get over ``spark.sql.files.maxPartitionBytes``.

    Adaptive execution never splits an explicit repartitioning, so that must grow with its data.
    """
    tasks_by_size = math.ceil(
        n_bytes / _get_bytes_setting(spark, "spark.sql.files.maxPartitionBytes")
    )
    return max(task_count(spark), min(tasks_by_size, _MAX_TASKS_BY_SIZE))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for stored tables."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def task_count_for_table(df: DataFrame) -> int:
    """Return the task count for compute-heavy work: one per core, or more for larger tables.

    Adaptive query execution only considers bytes and would coalesce such work into too few tasks.
    """
    spark = df.sparkSession
    tasks_by_size = estimated_bytes(df) // _MIN_SPLIT_BYTES
    return max(
        min(tasks_by_size, task_count(spark)), spark.sparkContext.defaultParallelism
    )


def is_small(df: DataFrame) -> bool:
    """Whether a table's files are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether both file size and measured in-memory size fit the broadcast threshold.

    File size alone is unreliable: millions of similar rows compress to almost nothing.
    """
    if not is_small(df):
        return False
    in_memory_bytes = (
        df.coalesce(1).agg(F.sum(_memory_bytes(struct("*"), df.schema))).first()[0]
    )
    return (in_memory_bytes or 0) <= _get_broadcast_threshold(df.sparkSession)


def _is_leaf_plan(df: DataFrame) -> bool:
    return df._jdf.queryExecution().analyzed().children().isEmpty()


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return _get_bytes_setting(spark, "spark.sql.autoBroadcastJoinThreshold")


def _get_bytes_setting(spark: SparkSession, name: str) -> int:
    size = spark.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def _memory_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = lit(_SLOT_BYTES).cast("long")
    match kind:
        case StringType() | BinaryType():
            size = slot_bytes + octet_length(value)
        case ArrayType(elementType=element_type):
            size = aggregate(
                value, slot_bytes, lambda acc, x: acc + _memory_bytes(x, element_type)
            )
        case MapType(keyType=key_type, valueType=value_type):
            key_bytes = _memory_bytes(map_keys(value), ArrayType(key_type))
            size = key_bytes + _memory_bytes(map_values(value), ArrayType(value_type))
        case StructType():
            size = sum(
                (_memory_bytes(value[field.name], field.dataType) for field in kind),
                slot_bytes,
            )
        case _:
            return slot_bytes
    return coalesce(size, slot_bytes)


def sample_range_boundaries(df: DataFrame, key: str, n_ranges: int) -> list[int]:
    """Return boundaries on an integer column that split a stored table into balanced ranges.

    Boundaries are estimated from a sample whose size depends only on the number of ranges.
    """
    if n_ranges < 2:
        return []
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE * n_ranges / max(df.count(), 1))
    sample = df.select(key).dropna().sample(fraction, seed=0).toArrow()[key].sort()
    positions = {len(sample) * index // n_ranges for index in range(n_ranges)} - {0}
    return sorted({sample[position].as_py() for position in positions})


def range_index(key: Column, cuts: Sequence[int]) -> Column:
    """Count the sorted boundaries in ``cuts`` that are at most ``key``, using binary search."""
    steps = long_array([1 << bit for bit in reversed(range(len(cuts).bit_length()))])

    def advance_index(index: Column, step: Column) -> Column:
        next_index = index + step.cast("int")
        return when(get(long_array(cuts), next_index - 1) <= key, next_index).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance_index)


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array that adds a single plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, if most would be idle.

    A scan that already has enough splits, as any large scan does, is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimated_bytes(df)
    if n_bytes > n_cores * _MAX_SPLIT_BYTES:
        return df
    # Counting the non-empty partitions does not read any columns.
    n_nonempty = (
        df.select(spark_partition_id()).distinct().count()
        if n_bytes > _MIN_SPLIT_BYTES
        else 1
    )
    return df if 2 * n_nonempty > n_cores else df.repartition(n_cores)


def salt_bucket_counts(df: DataFrame, by: Sequence[str]) -> Column | None:
    """Return an expression for each group's salt bucket count, or None if no group is skewed.

    A group is skewed if it exceeds a quarter of an average task's rows. Sizes are estimated from
    a small sample of the key columns, and only hot key hashes are collected to the driver.
    """
    if is_small(df):
        return None
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / min_rows)
    group_hash = xxhash64(lit(0), *by)
    sizes = (
        df.select(group_hash.alias("group"))
        .sample(fraction, seed=0)
        .rollup("group")
        .count()
    )
    largest_groups = sizes.where(col("count") > min_rows * fraction).orderBy(
        desc("count")
    )
    collected = largest_groups.limit(_MAX_HOT_GROUPS + 1).toArrow().to_pydict()
    size_by_hash = dict(zip(collected["group"], collected["count"]))

    # The rollup's grand total is the row with a null group.
    total = size_by_hash.pop(None, 0)
    bucket_size = max(
        min_rows * fraction, total / (task_count(spark) * _SLICES_PER_TASK)
    )
    keys_by_bucket_count = defaultdict(list)
    for key, size in size_by_hash.items():
        if size > bucket_size:
            keys_by_bucket_count[2 ** math.ceil(math.log2(size / bucket_size))].append(
                key
            )
    cases = [
        when(group_hash.isin(keys), n_buckets)
        for n_buckets, keys in keys_by_bucket_count.items()
    ]
    return coalesce(*cases, lit(1)) if cases else None


def null_safe_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, keeping one copy of the keys. For inner and left-side joins."""
    right_aliases = {name: f"_right_{name}" for name in by}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_by_group(
    df: DataFrame,
    lookup: DataFrame,
    by: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a large table to a lookup with a few rows per group, such as points to their models.

    The lookup is broadcast to avoid a shuffle if its measured in-memory size is small enough.
    Otherwise skewed groups are salted with a hash of the ``spread_by`` column, and only their
    lookup rows are replicated to each salt bucket.
    """
    # Fail fast on a missing setting, rather than only once the lookup has grown.
    shared_folder(df.sparkSession)
    if not _is_leaf_plan(lookup):
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return null_safe_join(df, broadcast(lookup), by, how)
    # The merge hint prevents Spark from auto-broadcasting based on file size.
    n_buckets = salt_bucket_counts(df, by)
    if n_buckets is None:
        return null_safe_join(df, lookup.hint("merge"), by, how)
    # Align the join key types: hot keys are identified by hash, which depends on the data type.
    lookup = lookup.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in by}
    )
    salted = df.withColumn("_slice", pmod(F.hash(spread_by), n_buckets))
    replicated_lookup = lookup.withColumn(
        "_slice", explode(sequence(lit(0), n_buckets - 1))
    )
    return null_safe_join(
        salted, replicated_lookup.hint("merge"), [*by, "_slice"], how
    ).drop("_slice")


def split_by_group_size(
    df: DataFrame, by: Sequence[str], max_rows: int, spread_by: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most ``max_rows`` and larger groups (None if there are none).

    Each group in the first DataFrame fits in a single task. Sizes are counted exactly, unless
    a small sample shows that no group is close to the limit.
    """
    shared_folder(df.sparkSession)
    if max_rows > _SAMPLED_ROWS_AT_LIMIT:
        sample = df.select(*by).sample(_SAMPLED_ROWS_AT_LIMIT / max_rows, seed=0)
        sampled_sizes = sample.groupBy(*by).agg(count("*").alias("_size"))
        if sampled_sizes.where(col("_size") > _SAMPLED_ROWS_AT_LIMIT / 4).isEmpty():
            return df, None
    sizes = df.groupBy(*by).agg(count("*").alias("_size"))
    large_groups = sizes.where(col("_size") > max_rows).drop("_size")
    if large_groups.isEmpty():
        return df, None
    large_groups = materialize(large_groups)
    return (
        join_by_group(df, large_groups, by, spread_by, "left_anti"),
        join_by_group(df, large_groups, by, spread_by, "left_semi"),
    )
