"""Selection bias in coin tossing: how selecting one coin from many affects its observed rate.

A series is a set of coins tested together. ``coins`` is the output of ``success_rates``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    max_by,
    min_by,
    stddev_pop,
    struct,
    when,
)

from tallyfit.functions.probability import hoeffding_bound
from tallyfit.functions.randomness import DEFAULT_SEED, random_key


def select_valid_outcomes(tosses: DataFrame) -> DataFrame:
    """Drop tosses with a null outcome and select the ID and outcome columns."""
    valid_df = tosses.where(col("heads").isNotNull())
    return valid_df.select("toss_id", "series_id", "coin_id", "heads")


def count_heads(distinct_outcomes: DataFrame) -> DataFrame:
    """Compute each coin's toss count ``n``, ``n_heads`` and ``rate``. Supports streaming input."""
    n, n_heads = count("*"), count_if("heads")
    by_coin = distinct_outcomes.groupBy("series_id", "coin_id")
    return by_coin.agg(
        n.alias("n"), n_heads.alias("n_heads"), (n_heads / n).alias("rate")
    )


def success_rates(tosses: DataFrame) -> DataFrame:
    """Apply ``count_heads`` to the valid tosses after deduplicating redelivered records."""
    return count_heads(select_valid_outcomes(tosses).distinct())


def select_coins_per_series(coins: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Select the first coin, the lowest-rate coin and a random coin per series, with their rates.

    Ties for the lowest rate are broken by the smallest ``coin_id``.
    """
    random_sort_key = _random_pick_key(seed)
    return coins.groupBy("series_id").agg(
        count("*").alias("n_coins"),
        F.min("coin_id").alias("first_coin"),
        min_by("rate", "coin_id").alias("v_first"),
        min_by("coin_id", struct("rate", "coin_id")).alias("min_coin"),
        F.min("rate").alias("v_min"),
        min_by("coin_id", random_sort_key).alias("random_coin"),
        min_by("rate", random_sort_key).alias("v_random"),
    )


def unpivot_pick_rates(picks: DataFrame) -> DataFrame:
    """Unpivot ``select_coins_per_series`` output to one row per series and ``pick``.

    ``pick`` is 'first', 'min' or 'random'.
    """
    rate_cols = [col(f"v_{pick}").alias(pick) for pick in ("first", "min", "random")]
    return picks.unpivot("series_id", rate_cols, "pick", "rate")


def selection_summary(picks: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of each pick's rate across series."""
    agg_exprs = (
        agg_func(f"v_{pick}").alias(f"{name}_{pick}")
        for pick in ("first", "min", "random")
        for name, agg_func in (("mean", avg), ("sd", stddev_pop))
    )
    return picks.agg(count("*").alias("n_series"), *agg_exprs)


def build_coin_sets(coins: DataFrame, seed: int | None = None) -> DataFrame:
    """Return coins labelled by ``pick``: 'first' and 'min' per series, and 'all' as a baseline.

    If a seed is given, also include the 'random' coin from ``select_coins_per_series``.
    """
    metric_cols = ("n", "n_heads", "rate")
    sort_keys = {"first": col("coin_id"), "min": struct("rate", "coin_id")}
    if seed is not None:
        sort_keys["random"] = _random_pick_key(seed)
    pick_exprs = [
        min_by(struct(lit(pick).alias("pick"), *metric_cols), key)
        for pick, key in sort_keys.items()
    ]
    picks = coins.groupBy("series_id").agg(array(pick_exprs).alias("picks"))
    return picks.select(inline("picks")).union(coins.select(lit("all"), *metric_cols))


def hoeffding_check(
    coin_sets: DataFrame, epsilon_percents: Sequence[int] = (5, 15, 25, 35, 45)
) -> DataFrame:
    """Compare the observed P(|rate - 1/2| > epsilon) to Hoeffding's bound per pick and epsilon."""
    epsilon_pct = col("epsilon_pct")
    n = col("n")
    frequency = col("count")
    # Test |n_heads / n - 1/2| > epsilon_pct / 100 in integers to exclude rates exactly at the limit.
    exceeds_epsilon = 50 * F.abs(2 * col("n_heads") - n) > epsilon_pct * n
    n_coins = F.sum(frequency)
    n_beyond = F.sum(when(exceeds_epsilon, frequency).otherwise(0))
    bound = F.sum(frequency * hoeffding_bound(epsilon_pct / 100, n)) / n_coins
    return (
        coin_sets.groupBy("pick", "n", "n_heads")
        .count()
        .withColumn("epsilon_pct", explode(lit(list(epsilon_percents))))
        .groupBy("pick", "epsilon_pct")
        .agg(
            n_coins.alias("n_coins"),
            n_beyond.alias("n_beyond"),
            (n_beyond / n_coins).alias("observed"),
            bound.alias("bound"),
            (n_beyond / n_coins <= bound).alias("holds"),
        )
    )


def most_deviant_coin(coins: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Test each series' most deviant coin for bias, with raw and Bonferroni-corrected bounds."""
    n = col("n")
    # Rank the deviation n * (rate - 1/2)^2 by integer quotient and remainder, because a single
    # double lacks the precision to distinguish close fractions.
    excess_heads = (2 * col("n_heads") - n).cast("decimal(18, 0)")
    sort_key = struct(
        call_function("div", excess_heads * excess_heads, n),
        (excess_heads * excess_heads % n).cast("double") / n,
        bitwise_not("coin_id"),
    )
    most_deviant_df = coins.groupBy("series_id").agg(
        count("*").alias("n_coins"),
        max_by(struct("coin_id", "n", "rate"), sort_key).alias("coin"),
    )
    coin_bound = least(lit(1.0), hoeffding_bound(col("rate") - 0.5, n))
    series_bound = least(lit(1.0), col("n_coins") * coin_bound)
    return most_deviant_df.select("series_id", "n_coins", "coin.*").withColumns(
        {
            "coin_bound": coin_bound,
            "series_bound": series_bound,
            "biased": series_bound < alpha,
        }
    )


def series_rates(coins: DataFrame) -> DataFrame:
    """Compute each series' coin and toss counts and its first, minimum and mean coin rate."""
    return coins.groupBy("series_id").agg(
        count("*").alias("n_coins"),
        F.sum("n").alias("n_tosses"),
        min_by("rate", "coin_id").alias("v_first"),
        F.min("rate").alias("v_min"),
        avg("rate").alias("v_mean"),
    )


def _random_pick_key(seed: int) -> Column:
    return random_key(seed, "pick", "series_id", "coin_id")
