"""Exact search for the most frequent item pairs, using upper-bound pruning.

A single pass computes an upper bound (the ``ceiling`` column) on the count of any pair containing
each item. Items whose bound is too low are pruned from the baskets before pairs are generated.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    greatest,
    least,
    lit,
    xxhash64,
    zeroifnull,
)

from tallyfit.operators import pairs
from tallyfit.operators.pairs import (
    TILE_WIDTH,
    count_pairs,
    filter_items,
    pair_count_for_size,
)
from tallyfit.operators.ranking import top_k, top_k_per_group
from tallyfit.operators.skew import join_by_group, null_safe_join, split_by_group_size
from tallyfit.sources.scratch import materialize

# Number of candidate items that seed a search, and the maximum allowed in an isin filter.
_INITIAL_CANDIDATES = 128
_MAX_CANDIDATES = 5_000

# A grouped search seeds each group with this many items per requested rank, and broadcasts at
# most this many 8-byte item keys in total.
_SEED_ITEMS_PER_RANK = 8
_MAX_ITEM_KEYS = 200_000


def pair_order() -> list[Column]:
    """Return the sort order for pairs: count descending, with ties broken by items descending."""
    return [desc("n"), desc("item_a"), desc("item_b")]


def min_count_for_share(share: float, total: int) -> int:
    """Return the smallest positive count >= ``share * total``, avoiding floating-point error."""
    return max(1, math.ceil(Fraction(str(share)) * total))


def top_pairs(baskets: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` most frequent pairs, ranked in ``place``. Items are compared as strings."""
    # The search takes several passes, so materialize the baskets to avoid reparsing them.
    baskets = materialize(baskets.select("items"))

    def generate_occurrences(items: list | None) -> DataFrame:
        return pairs.pair_occurrences(filter_items(baskets, items))

    return _search_top_pairs(_item_upper_bounds(baskets), generate_occurrences, k)


def top_pairs_of_rows(
    df: DataFrame, basket_col: str, item_col: str, k: int, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Like ``top_pairs``, but for baskets stored one item per row, such as order line items.

    A basket with more than ``tile_width`` rows is never collected into a single array.
    """
    df = (
        df.select(basket_col, item_col)
        .toDF("basket", "item")
        .where(col("item").isNotNull())
    )
    narrow_df, wide_df = split_by_group_size(
        df, ["basket"], tile_width, spread_by="item"
    )
    baskets = narrow_df.groupBy("basket").agg(collect_list("item").alias("items"))
    if wide_df is None:
        # Skip pruning: re-aggregating the baskets on every pass would cost more than it saves.
        return _rank_top_pairs(pairs.explode_narrow_pairs(baskets), k)

    item_counts_df = materialize(
        wide_df.groupBy("basket", "item").agg(count("*").alias("copies"))
    )
    baskets = materialize(baskets.select("items"))

    def generate_occurrences(items: list | None) -> DataFrame:
        filtered_df = (
            item_counts_df
            if items is None
            else item_counts_df.where(col("item").isin(items))
        )
        narrow_pairs_df = pairs.explode_narrow_pairs(filter_items(baskets, items))
        return narrow_pairs_df.union(
            pairs.pairs_from_item_counts(filtered_df, tile_width)
        )

    max_counts_df = item_counts_df.groupBy("basket").agg(F.max("copies").alias("peak"))
    wide_bounds_df = join_by_group(
        item_counts_df, max_counts_df, ["basket"], spread_by="item"
    ).select("item", (col("copies") * col("peak")).alias("ceiling"))
    return _search_top_pairs(
        _item_upper_bounds(baskets).union(wide_bounds_df), generate_occurrences, k
    )


def top_pairs_by_group(baskets: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return each group's ``k`` most frequent pairs and their ``share`` of its pair occurrences."""
    materialized_df = materialize(baskets.select(*by, "items"))
    # Count from the original input: the materialized copy has more baskets per task, too many
    # when few pairs can be pruned.
    counts_df = _count_candidate_pairs(
        baskets, _find_group_candidates(materialized_df, by, k), by
    )
    top_pairs_df = top_k_per_group(counts_df, by, pair_order(), k)
    with_totals_df = null_safe_join(
        top_pairs_df, materialized_df.groupBy(*by).agg(_total_pairs()), by
    )
    return with_totals_df.withColumn("share", col("n") / col("n_pairs")).drop("n_pairs")


def frequent_pairs(baskets: DataFrame, min_share: float) -> DataFrame:
    """Return exact counts for pairs with at least ``min_share`` of all ``n_pairs`` occurrences.

    The item upper bounds sum to at most twice the number of occurrences, so at most
    ``2 / min_share`` items can be in a frequent pair and the number of counters does not grow
    with the data.
    """
    baskets = materialize(baskets.select("items"))
    n_pairs = baskets.agg(_total_pairs()).first().n_pairs
    min_count = min_count_for_share(min_share, n_pairs)
    candidates_df = _sum_upper_bounds(_item_upper_bounds(baskets)).where(
        col("ceiling") >= min_count
    )
    items = [row.item for row in candidates_df.collect()]
    frequent_df = count_pairs(filter_items(baskets, items)).where(col("n") >= min_count)
    return frequent_df.withColumn("n_pairs", lit(n_pairs).cast("bigint"))


def _total_pairs() -> Column:
    return zeroifnull(F.sum(pair_count_for_size(array_size("items")))).alias("n_pairs")


def _item_upper_bounds(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return an upper bound on each basket element's contribution to any single pair count."""
    size = F.size("items")
    max_copies = size - F.size(array_distinct("items")) + 1
    with_bound_df = baskets.withColumn(
        "ceiling", least(size - 1, max_copies).cast("bigint")
    )
    exploded_df = with_bound_df.select(
        *by, explode_outer("items").alias("item"), "ceiling"
    )
    return exploded_df.where(col("item").isNotNull())


def _sum_upper_bounds(bounds_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return bounds_df.groupBy(*by, "item").agg(F.sum("ceiling").alias("ceiling"))


def _rank_top_pairs(occurrences_df: DataFrame, k: int) -> DataFrame:
    """Count pairs in the items' native type (cheaper for numbers), then rank them as strings."""
    a = col("item_a").cast("string")
    b = col("item_b").cast("string")
    string_items = {"item_a": least(a, b), "item_b": greatest(a, b)}
    return top_k(
        pairs.sum_pair_occurrences(occurrences_df).withColumns(string_items),
        pair_order(),
        k,
    )


def _search_top_pairs(
    bounds_df: DataFrame,
    generate_occurrences: Callable[[list | None], DataFrame],
    k: int,
) -> DataFrame:
    """Find the ``k`` most frequent pairs, given a function from items to their pair occurrences.

    Pairs among the items with the highest upper bounds give a minimum count for the top ``k``.
    Every item whose bound meets that threshold is a candidate. If there are too many candidates,
    all pairs are counted.
    """
    item_bounds_df = _sum_upper_bounds(bounds_df)
    seed_rows = item_bounds_df.orderBy(desc("ceiling")).take(_INITIAL_CANDIDATES + 1)
    seed_pairs = _rank_top_pairs(
        generate_occurrences([row.item for row in seed_rows[:_INITIAL_CANDIDATES]]), k
    ).toArrow()
    min_count = min(seed_pairs["n"].to_pylist()) if len(seed_pairs) == k else 1
    if len(seed_rows) <= _INITIAL_CANDIDATES or seed_rows[-1].ceiling < min_count:
        return bounds_df.sparkSession.createDataFrame(seed_pairs)

    candidates_df = item_bounds_df.where(col("ceiling") >= min_count)
    candidates = [row.item for row in candidates_df.take(_MAX_CANDIDATES + 1)]
    return _rank_top_pairs(
        generate_occurrences(
            candidates if len(candidates) <= _MAX_CANDIDATES else None
        ),
        k,
    )


def _find_group_candidates(
    baskets: DataFrame, by: Sequence[str], k: int
) -> DataFrame | None:
    """Return the candidate item keys for each group's top ``k`` pairs, or None if too many.

    Pairs among a group's items with the highest upper bounds give a minimum count for its top
    ``k``. Items whose bound in that group is below the threshold are pruned.
    """
    item_bounds_df = materialize(_sum_upper_bounds(_item_upper_bounds(baskets, by), by))
    seed_items_df = top_k_per_group(
        item_bounds_df, by, [desc("ceiling"), "item"], _SEED_ITEMS_PER_RANK * k
    )
    seed_keys_df = _item_keys(seed_items_df, by)
    if seed_keys_df is None:
        return None

    seed_pairs_df = top_k_per_group(
        _count_candidate_pairs(baskets, seed_keys_df, by), by, pair_order(), k
    )
    thresholds_df = seed_pairs_df.where(col("place") == k).select(*by, "n")
    with_threshold_df = join_by_group(
        item_bounds_df, thresholds_df, by, spread_by="item", how="left"
    )
    # If a group's seed items form fewer than k pairs, keep every item that occurs in any pair.
    return _item_keys(
        with_threshold_df.where(col("ceiling") >= coalesce("n", lit(1))), by
    )


def _item_keys(items: DataFrame, by: Sequence[str]) -> DataFrame | None:
    """Return a hash key per group and item, or None if there are too many to broadcast.

    Hash collisions are harmless: they only cause a few extra pairs to be counted.
    """
    keys_df = materialize(items.select(xxhash64(*by, "item").alias("_key")))
    return keys_df if keys_df.count() <= _MAX_ITEM_KEYS else None


def _count_candidate_pairs(
    baskets: DataFrame, keys_df: DataFrame | None, by: Sequence[str]
) -> DataFrame:
    """Count the pairs whose items are both in ``keys_df``, or all pairs if it is None.

    Spark pushes the broadcast semi-join below the aggregation, so other pairs are never shuffled.
    """
    counts_df = count_pairs(baskets, by)
    if keys_df is None:
        return counts_df
    for item_col in ("item_a", "item_b"):
        counts_df = counts_df.join(
            broadcast(keys_df), xxhash64(*by, item_col) == col("_key"), "left_semi"
        )
    return counts_df
