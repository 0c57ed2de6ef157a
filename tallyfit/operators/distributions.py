"""Compute data for distribution plots: density histograms and fitted normal curves.

Both are computed per group and skip non-finite values. A group's range spans its minimum to its
maximum value, extended by 0.5 on each side if the two are equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    stddev_pop,
    struct,
    when,
)

from tallyfit.functions.linear import is_finite
from tallyfit.functions.probability import normal_density
from tallyfit.operators.skew import join_by_group
from tallyfit.sources.scratch import materialize

# Values within this tolerance below an interior bin edge are assigned to the upper bin.
_EDGE_TOLERANCE = 1e-12


def density_histogram(
    df: DataFrame, value_col: str, by: Sequence[str], bins: int = 11
) -> DataFrame:
    """Compute ``n`` and ``density`` per group and equal-width ``bin``, including empty bins."""
    group_key = struct(*by, lit(0)).alias("group")
    value_counts_df = materialize(
        df.where(is_finite(value_col)).groupBy(group_key, value_col).count()
    )
    low, high = _histogram_bounds(value_col)
    bounds_df = value_counts_df.groupBy("group").agg(
        low.alias("low"), high.alias("high"), F.sum("count").alias("size")
    )

    low = col("low")
    bin_width = (col("high") - col("low")) / bins
    bin_index = col("bin")
    bin_expr = least(
        floor((col(value_col) - low + _EDGE_TOLERANCE) / bin_width), lit(bins - 1)
    )
    binned_df = join_by_group(
        value_counts_df, bounds_df, ["group"], value_col
    ).withColumn("bin", bin_expr.cast("int"))
    all_bins_df = bounds_df.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    bin_counts_df = (
        binned_df.unionByName(
            all_bins_df.withColumn("count", lit(0)), allowMissingColumns=True
        )
        .groupBy(all_bins_df.columns)
        .agg(F.sum("count").alias("n"))
    )
    return bin_counts_df.select(
        *(col("group")[name].alias(name) for name in by),
        "bin",
        (low + bin_index * bin_width).alias("lower_edge"),
        (low + (bin_index + 1) * bin_width).alias("upper_edge"),
        "n",
        (col("n") / (col("size") * bin_width)).alias("density"),
    )


def normal_fit_curve(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    points: int = 100,
    padding: float = 0.05,
) -> DataFrame:
    """Evaluate each group's fitted normal ``density`` at evenly spaced ``x`` in the padded range."""
    low, high = _histogram_bounds(value_col)
    pad_width = padding * (high - low)
    sigma = when(F.min(value_col) == F.max(value_col), 0.0).otherwise(
        stddev_pop(value_col)
    )
    params_df = (
        df.where(is_finite(value_col))
        .groupBy(*by)
        .agg(
            avg(value_col).alias("mu"),
            sigma.alias("sigma"),
            (low - pad_width).alias("first"),
            ((high - low + 2 * pad_width) / (points - 1)).alias("step"),
        )
        .where(col("mu").isNotNull())
    )
    x = col("first") + col("point_no") * col("step")
    density = normal_density(x, col("mu"), col("sigma"))
    curves_df = params_df.withColumn(
        "point_no", explode(sequence(lit(0), lit(points - 1)))
    )
    return curves_df.select(
        *by, "point_no", "mu", "sigma", x.alias("x"), density.alias("density")
    )


def _histogram_bounds(value_col: str) -> tuple[Column, Column]:
    min_value = F.min(value_col)
    max_value = F.max(value_col)
    pad_width = when(min_value == max_value, 0.5).otherwise(0.0)
    return min_value - pad_width, max_value + pad_width
