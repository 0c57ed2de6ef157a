"""Fixed-size sketches: HyperLogLog for distinct counts, Misra-Gries for frequent words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyfit.operators.pairs import pair_occurrences
from tallyfit.operators.ranking import top_k
from tallyfit.operators.skew import null_safe_join
from tallyfit.operators.words import explode_lowercase_words

# 2^14 registers give a standard error of 0.8%, and near-exact counts at low cardinality.
SKETCH_BITS = 14


def estimate_distinct_pairs(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact ``n_pairs`` and approximate distinct item and pair counts per group."""
    items = baskets.select(*by, explode_outer("items").alias("item"))
    # Hash the items first, because HLL sketches ignore empty strings.
    item_hash = when(col("item").isNotNull(), xxhash64("item"))
    item_counts = items.groupBy(*by).agg(
        _estimate_distinct(item_hash).alias("items_estimate")
    )
    pair_counts = (
        pair_occurrences(baskets, by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n_pairs"),
            _estimate_distinct(xxhash64("item_a", "item_b")).alias("pairs_estimate"),
        )
    )
    joined = null_safe_join(item_counts, pair_counts, by, "left").fillna(
        0, ["n_pairs", "pairs_estimate"]
    )
    return joined.select(*by, "n_pairs", "items_estimate", "pairs_estimate")


def estimate_vocabulary(lines: DataFrame, day: str, text: str = "line") -> DataFrame:
    """Return each day's exact ``n_words`` and estimated daily and cumulative vocabulary sizes."""
    daily_sketches = (
        explode_lowercase_words(lines, [day], text)
        .groupBy(day)
        .agg(
            count("*").alias("n_words"),
            hll_sketch_agg("word", SKETCH_BITS).alias("sketch"),
        )
    )
    # The unpartitioned window is safe: it reads one sketch per day, regardless of text volume.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy(day))
    return daily_sketches.select(
        day,
        "n_words",
        hll_sketch_estimate("sketch").alias("day_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("running_estimate"),
    )


def update_word_summary(
    summary: DataFrame, lines: DataFrame, n_counters: int
) -> DataFrame:
    """Merge lines into a Misra-Gries summary: at most one row of exact ``n_words`` and ``counters``.

    New word counts are added to the counters, then the largest evicted count is subtracted from
    the rest (Agarwal et al., "Mergeable Summaries", 2012). As a result, ``n_estimate`` never
    overestimates, and underestimates by at most ``n_words / n_counters``.
    """
    # The rollup emits the grand total under a null word, so the lines are scanned only once.
    new_counts = (
        explode_lowercase_words(lines).rollup("word").agg(count("*").alias("n"))
    )
    previous_counts = summary.select(inline("counters")).union(
        summary.select(lit(None), "n_words")
    )
    counts = (
        new_counts.union(previous_counts).groupBy("word").agg(F.sum("n").alias("n"))
    )

    first_evicted_rank = n_counters + 2
    top_counts = top_k(counts, [desc("n"), asc_nulls_first("word")], first_evicted_rank)
    decrement = F.max(when(col("place") == first_evicted_rank, col("n"))).over(
        Window.partitionBy()
    )
    estimates = top_counts.withColumn("n_estimate", col("n") - zeroifnull(decrement))
    is_retained = col("word").isNotNull() & (col("n_estimate") > 0)
    return estimates.agg(
        zeroifnull(F.max("n")).alias("n_words"),
        collect_list(when(is_retained, struct("word", "n_estimate"))).alias("counters"),
    )


def _estimate_distinct(value: Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(value, SKETCH_BITS))
