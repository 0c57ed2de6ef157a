"""Top-k selection, overall or per group, with a 1-based rank in the ``place`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, row_number

from tallyfit.operators.skew import salt_bucket_counts

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task emits only its local top ``k``."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so a skewed group
    contributes at most ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    value_cols = [name for name in df.columns if name not in by]
    return df.select(*by, rank.alias("place"), *value_cols).where(col("place") <= k)


def earliest_per_group(
    df: DataFrame, by: Sequence[str], id_col: str, k: int
) -> DataFrame:
    """Return the ``k`` rows with the smallest ids in each group of a stored table, for any ``k``.

    A scan can have so many tasks that even ``k`` rows from each would overload a single reducer,
    so skewed groups are first salted and reduced to ``k`` rows per salt bucket.
    """
    n_salt_buckets = salt_bucket_counts(df, by)
    if n_salt_buckets is not None:
        salted_df = df.withColumn("_slice", pmod(F.hash(id_col), n_salt_buckets))
        df = top_k_per_group(salted_df, [*by, "_slice"], [id_col], k).drop(
            "_slice", "place"
        )
    return top_k_per_group(df, by, [id_col], k)
