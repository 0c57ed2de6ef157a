"""Probabilities estimated from observed events. Rows with a null outcome are skipped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from tallyfit.functions.probability import prob_at_least_once


def conditional_probability(
    df: DataFrame, first_col: str, second_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate P(first), P(first and second) and P(second | first) for each group."""
    n = count("*")
    n_first = count_if(first_col)
    n_both = count_if(col(first_col) & col(second_col))
    return (
        df.where(col(first_col).isNotNull() & col(second_col).isNotNull())
        .groupBy(*by)
        .agg(
            n.alias("n"),
            try_divide(n_first, n).alias("p_first"),
            try_divide(n_both, n).alias("p_both"),
            try_divide(n_both, n_first).alias("p_second_given_first"),
        )
    )


def zero_hit_probability(
    df: DataFrame,
    hit_col: str,
    by: Sequence[str] = (),
    n_draws: int = 10,
    n_samples: int = 1_000,
) -> DataFrame:
    """Estimate the probability of a sample with no hits from each group's hit rate ``mu``.

    ``p_none`` is the probability for a single sample of size ``n_draws``. ``p_any`` is the
    probability that at least one of ``n_samples`` such samples has no hits.
    """
    n = count("*")
    rates_df = (
        df.where(col(hit_col).isNotNull())
        .groupBy(*by)
        .agg(
            n.alias("n"),
            try_divide(count_if(hit_col), n).alias("mu"),
            F.pow(try_divide(count_if(~col(hit_col)), n), n_draws).alias("p_none"),
        )
    )
    return rates_df.withColumn("p_any", prob_at_least_once(col("p_none"), n_samples))
