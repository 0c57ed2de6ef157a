"""Random ranking, exact sampling, label noise and train/test splits.

``row_id`` names a column that is unique within each group. Results are deterministic for the
same rows and seed, regardless of row order or partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    when,
)

from tallyfit.functions.randomness import DEFAULT_SEED, random_key, unit_interval
from tallyfit.operators.skew import (
    join_by_group,
    null_safe_join,
    salt_bucket_counts,
    task_count,
)

_MIN_KEY_RANGES = 256


def holdout_split(
    df: DataFrame, row_id: str, train_share: float = 0.7, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``new_phase`` ('train' or 'test'). Assignments are stable as the table grows."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must be between 0 and 1, not {train_share}")
    is_train = unit_interval(random_key(seed, "holdout", row_id)) < train_share
    return df.withColumn("new_phase", when(is_train, "train").otherwise("test"))


def add_random_rank(
    df: DataFrame,
    by: Sequence[str],
    row_id: str,
    namespace: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each row's random rank within its group (``place``) and the ``group_size``.

    Skewed groups are range-partitioned by random key. Each range is ranked in a separate task,
    and its ranks are then offset by the row count of the preceding ranges.
    """
    n_buckets = salt_bucket_counts(df, by)
    keyed = df.withColumn("_key", random_key(seed, namespace, *by, row_id))
    if n_buckets is None:
        return _add_row_numbers(keyed, by, row_id).drop("_key")

    range_keys = [*by, "_range"]
    keyed = keyed.withColumn("_range", floor(unit_interval("_key") * n_buckets))
    # Safe to broadcast: only skewed groups have offsets, a few rows per task at any data size.
    offsets = _range_sizes(keyed.where(n_buckets > 1), by).drop("_size")
    ranked = null_safe_join(
        _add_row_numbers(keyed, range_keys, row_id),
        broadcast(offsets),
        range_keys,
        "left",
    )
    return ranked.select(
        *df.columns,
        (col("place") + coalesce("_before", lit(0))).alias("place"),
        coalesce("_total", "group_size").alias("group_size"),
    )


def shuffle_rank(
    df: DataFrame,
    by: Sequence[str],
    row_id: str,
    n_epochs: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replicate each row per ``epoch``, with an independent random rank (``place``) in each."""
    epoch_rows = df.withColumn("epoch", explode(sequence(lit(1), lit(n_epochs))))
    return add_random_rank(epoch_rows, [*by, "epoch"], row_id, "shuffle", seed).drop(
        "group_size"
    )


def flip_labels(
    df: DataFrame,
    by: Sequence[str],
    row_id: str,
    percent: int = 10,
    label: str = "y",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Negate exactly ``percent`` of each group's labels, rounded down.

    Adds a ``flipped`` flag and the resulting label as ``<label>_noisy``.
    """
    _validate_percent(percent)
    ranked = add_random_rank(df, by, row_id, "flip", seed)
    return flip_labels_by_rank(ranked, lit(percent), label)


def flip_labels_by_rank(
    ranked: DataFrame, percent: Column, label: str = "y"
) -> DataFrame:
    """Flip labels in ``add_random_rank`` output, so several noise levels can reuse one ranking."""
    is_flipped = col("place") <= _percent_of("group_size", percent)
    noisy_label = when(is_flipped, -col(label)).otherwise(col(label))
    flagged = ranked.withColumns({"flipped": is_flipped, f"{label}_noisy": noisy_label})
    return flagged.drop("place", "group_size")


def sample_exact(
    df: DataFrame,
    row_id: str,
    percent: int = 10,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``percent`` of the rows, rounded down, overall or from each of a few strata.

    Selects the rows with the smallest random keys. A key histogram identifies the ranges that
    are fully included, so only the boundary range needs to be shuffled and ranked.
    """
    _validate_percent(percent)
    range_keys = [*by, "_range"]
    n_ranges = max(_MIN_KEY_RANGES, 4 * task_count(df.sparkSession))
    keyed = df.withColumn("_key", random_key(seed, "sample", *by, row_id))
    keyed = keyed.withColumn("_range", floor(unit_interval("_key") * n_ranges))

    quota = _percent_of("_total", lit(percent)) - col("_before")
    quotas = _range_sizes(keyed, by).select(*range_keys, "_size", quota.alias("_quota"))
    candidates = join_by_group(
        keyed, quotas.where(col("_quota") > 0), range_keys, row_id
    )
    is_full_range = col("_quota") >= col("_size")
    boundary_range = _add_row_numbers(
        candidates.where(~is_full_range), range_keys, row_id
    )
    remainder = boundary_range.where(col("place") <= col("_quota"))
    return (
        candidates.where(is_full_range)
        .select(df.columns)
        .union(remainder.select(df.columns))
    )


def oversampling_share(sample_size: int, population_size: int) -> float:
    """Return the sampling fraction needed to capture the ``sample_size`` smallest random keys.

    The margin keeps the probability of undersampling below 1e-30, by the Chernoff bound used in
    Meng, "Scalable Simple Random Sampling and Stratified Sampling" (2013).
    """
    neg_log_delta = math.log(1e30)
    expected_size = (
        sample_size
        + neg_log_delta
        + math.sqrt(neg_log_delta**2 + 2 * neg_log_delta * sample_size)
    )
    return min(1.0, expected_size / max(population_size, 1))


def _validate_percent(percent: int) -> None:
    if percent not in range(101):
        raise ValueError(f"percent must be a whole number from 0 to 100, not {percent}")


def _percent_of(size_col: str, percent: Column) -> Column:
    """Take a percentage using integer division, since ``floor(100 * 0.29)`` is 28 in doubles."""
    return call_function("div", col(size_col) * percent, lit(100))


def _add_row_numbers(keyed: DataFrame, by: Sequence[str], row_id: str) -> DataFrame:
    ordered_window = Window.partitionBy(*by).orderBy("_key", row_id)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = row_number().over(ordered_window).cast("bigint")
    return keyed.withColumns(
        {"place": rank, "group_size": count("*").over(full_window)}
    )


def _range_sizes(keyed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the rows in each key range, in its group's preceding ranges and in the whole group."""
    sizes = keyed.groupBy(*by, "_range").agg(count("*").alias("_size"))
    ordered_window = Window.partitionBy(*by).orderBy("_range")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.sum("_size").over(ordered_window) - col("_size")
    return sizes.withColumns(
        {"_before": offset, "_total": F.sum("_size").over(full_window)}
    )
