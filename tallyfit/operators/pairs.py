"""Count item co-occurrences within baskets.

A basket is a row with an array ``items`` of non-null values. Each pair of array positions is one
occurrence of the pair ``item_a <= item_b``.

Narrow baskets are exploded map-side and partially aggregated before the shuffle. A wide basket is
reduced to a bag (multiset) of its distinct items and their counts. The bag is split into tiles of
bounded size, which are distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tallyfit.operators.skew import join_by_group, task_count, task_count_for_table

# Maximum number of distinct items on one side of a tile.
TILE_WIDTH = 256

# Above this size, shuffling a basket is cheap compared with generating its pairs.
_MAX_NARROW_ITEMS = 48


def pair_count_for_size(size: Column) -> Column:
    """Return the number of unordered pairs among ``size`` positions."""
    return shiftright(size.cast("bigint") * (size - 1), 1)


def filter_items(baskets: DataFrame, items: list | None) -> DataFrame:
    """Keep only the given items in each basket, or all items if ``items`` is None."""
    if items is None:
        return baskets
    return baskets.withColumn("items", F.filter("items", lambda item: item.isin(items)))


def explode_narrow_pairs(
    baskets: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode baskets that are known to be narrow into one row per pair of positions."""
    following_items = F.slice("items", col("index") + 2, F.size("items"))
    # With a plain posexplode, the optimizer would sort each basket again to test it for emptiness.
    return (
        baskets.select(*keep_cols, sort_array("items").alias("items"))
        .select("*", posexplode_outer("items").alias("index", "item_a"))
        .select(*keep_cols, "item_a", explode(following_items).alias("item_b"))
        .withColumn("n", lit(1).cast("bigint"))
    )


def pair_occurrences(
    baskets: DataFrame, keep_cols: Sequence[str] = (), tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Return partial pair counts as rows of ``keep_cols``, ``item_a``, ``item_b`` and ``n``."""
    return _expand_pairs_by_basket_type(
        baskets, keep_cols, tile_width, F.size("items") > _MAX_NARROW_ITEMS
    )


def pairs_per_basket(
    baskets: DataFrame, keep_cols: Sequence[str], tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Like ``pair_occurrences``, but with exactly one row per basket and distinct pair.

    Baskets with duplicate items are also reduced to bags, so the pairs need no aggregation.
    """
    max_untiled_size = least(F.size(array_distinct("items")), lit(_MAX_NARROW_ITEMS))
    return _expand_pairs_by_basket_type(
        baskets, keep_cols, tile_width, F.size("items") > max_untiled_size
    )


def pairs_from_item_counts(
    item_counts_df: DataFrame, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Return pair occurrences for wide baskets given as ``(basket, item, copies)`` rows."""
    return _expand_tiles(_group_into_tiles(item_counts_df, tile_width))


def sum_pair_occurrences(
    occurrences_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum pair occurrences to one row per group and pair."""
    return occurrences_df.groupBy(*by, "item_a", "item_b").agg(F.sum("n").alias("n"))


def count_pairs(
    baskets: DataFrame, by: Sequence[str] = (), earlier: DataFrame | None = None
) -> DataFrame:
    """Count the occurrences ``n`` of every distinct pair, overall or per group.

    Existing counts in ``earlier`` must have the result's schema and are merged in the same shuffle.
    """
    occurrences_df = pair_occurrences(baskets, by)
    return sum_pair_occurrences(
        occurrences_df if earlier is None else occurrences_df.unionByName(earlier), by
    )


def size_profile(baskets: DataFrame) -> DataFrame:
    """Count baskets and pairs by basket size, with the share of pairs at that size or larger."""
    n_pairs = col("n_lines") * pair_count_for_size(col("n_items"))
    size_counts_df = baskets.groupBy(F.size("items").alias("n_items")).agg(
        count("*").alias("n_lines")
    )
    # An unpartitioned window is safe: there are fewer than sqrt(2 * total items) distinct sizes.
    cumulative_window = Window.orderBy(desc("n_items"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tail_share = try_divide(
        F.sum(n_pairs).over(cumulative_window), F.sum(n_pairs).over(total_window)
    )
    return size_counts_df.withColumns({"n_pairs": n_pairs, "tail_share": tail_share})


def _expand_pairs_by_basket_type(
    baskets: DataFrame, keep_cols: Sequence[str], tile_width: int, is_tiled: Column
) -> DataFrame:
    # Null out tiled baskets instead of filtering: predicate pushdown would parse every row twice.
    narrow_df = baskets.withColumn("items", when(~is_tiled, col("items")))
    # Deduplicate wide baskets so that each is expanded only once.
    deduplicated_df = (
        baskets.where(is_tiled)
        .groupBy(*keep_cols, "items")
        .agg(count("*").alias("_times"))
    )
    tiled_pairs_df = _tiled_pairs(deduplicated_df, [*keep_cols, "_times"], tile_width)
    weighted_pairs_df = tiled_pairs_df.withColumn("n", col("n") * col("_times")).drop(
        "_times"
    )
    return explode_narrow_pairs(narrow_df, keep_cols).union(weighted_pairs_df)


def _tiled_pairs(
    baskets: DataFrame, keep_cols: Sequence[str], tile_width: int
) -> DataFrame:
    return _expand_tiles(
        _split_into_tiles(_as_bags(baskets, keep_cols), keep_cols, tile_width),
        keep_cols,
    )


def _as_bags(baskets: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Run-length encode the sorted ``items`` into ``bag``: the distinct items and their counts."""
    items, run_ends = col("items"), col("ends")

    def mark_run_end(item: Column, index: Column) -> Column:
        return when(~item.eqNullSafe(get(items, index + 1)), index)

    def encode_run(end_index: Column, run_index: Column) -> Column:
        run_length = end_index - coalesce(get(run_ends, run_index - 1), lit(-1))
        return struct(
            items[end_index].alias("item"), run_length.cast("bigint").alias("copies")
        )

    return (
        baskets.select(*keep_cols, sort_array(items).alias("items"))
        .withColumn("ends", array_compact(transform(items, mark_run_end)))
        .select(*keep_cols, transform(run_ends, encode_run).alias("bag"))
    )


def _split_into_tiles(
    bags_df: DataFrame, keep_cols: Sequence[str], width: int
) -> DataFrame:
    """Split bags into blocks, and build tiles pairing each block with itself and each later one."""
    first_start = col("first")
    second_start = col("second")
    end = greatest(F.size("bag"), lit(1))
    tiles_df = (
        bags_df.withColumn("first", explode(sequence(lit(1), end, lit(width))))
        .withColumn("second", explode(sequence(first_start, end, lit(width))))
        .select(
            *keep_cols,
            F.slice("bag", first_start, width).alias("bag"),
            when(second_start > first_start, F.slice("bag", second_start, width)).alias(
                "other"
            ),
        )
    )
    return tiles_df.repartition(task_count_for_table(bags_df))


def _group_into_tiles(item_counts_df: DataFrame, width: int) -> DataFrame:
    """Build tiles from one row per ``basket`` and ``item`` by hashing items into blocks."""
    n_blocks = ceil(count("*") / width).cast("int").alias("n_blocks")
    with_block_count_df = join_by_group(
        item_counts_df,
        item_counts_df.groupBy("basket").agg(n_blocks),
        ["basket"],
        "item",
    )
    block_id = pmod(F.hash("item"), col("n_blocks"))
    bag_entry = struct("item", "copies")
    replicated_df = with_block_count_df.withColumn(
        "peer", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    tile_entries_df = replicated_df.select(
        "basket",
        least(block_id, "peer").alias("first"),
        greatest(block_id, "peer").alias("second"),
        when(block_id <= col("peer"), bag_entry).alias("near"),
        when(block_id > col("peer"), bag_entry).alias("far"),
    )
    tile_key = ["basket", "first", "second"]
    other_block = when(col("second") > col("first"), collect_list("far"))
    return (
        tile_entries_df.repartition(task_count(item_counts_df.sparkSession), *tile_key)
        .groupBy(tile_key)
        .agg(collect_list("near").alias("bag"), other_block.alias("other"))
        .drop(*tile_key)
    )


def _expand_tiles(tiles_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Pair each ``bag`` with ``other``, or with itself when ``other`` is null."""
    right_entries = coalesce("other", F.slice("bag", col("index") + 1, F.size("bag")))
    count_a = col("a.copies")
    is_same_item = col("a.item") == col("b.item")
    pair_count = when(is_same_item, pair_count_for_size(count_a)).otherwise(
        count_a * col("b.copies")
    )
    return (
        tiles_df.select("*", posexplode_outer("bag").alias("index", "a"))
        .select(*keep_cols, "a", explode(right_entries).alias("b"))
        .select(
            *keep_cols,
            least("a.item", "b.item").alias("item_a"),
            greatest("a.item", "b.item").alias("item_b"),
            pair_count.alias("n"),
        )
        .where(col("n") > 0)
    )
