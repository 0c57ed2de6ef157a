"""Market basket analysis: item counts, co-occurrence, association rules and frequent itemsets."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
    to_date,
    try_divide,
    unix_date,
    zeroifnull,
)

from tallyfit.operators.pair_search import min_count_for_share
from tallyfit.operators.pairs import count_pairs, filter_items
from tallyfit.operators.ranking import top_k_per_group
from tallyfit.operators.skew import join_by_group, ensure_parallelism
from tallyfit.sources.scratch import materialize


def count_items(baskets: DataFrame) -> DataFrame:
    """Return the occurrence count ``n`` of each ``item``."""
    items = baskets.select(explode_outer("items").alias("item")).dropna()
    return items.groupBy("item").agg(count("*").alias("n"))


def top_cooccurring_items(baskets: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` other items that co-occur most often with each ``item``."""
    directed_pairs = _symmetrise_pairs(count_pairs(baskets), "item", "partner")
    return top_k_per_group(directed_pairs, ["item"], [desc("n"), desc("partner")], k)


def backtest_partners(item_sets: DataFrame, test_days: int = 7) -> DataFrame:
    """Backtest each item's top co-occurring ``partner``, holding out the last ``test_days`` days.

    Baskets must have a unique ``line_id``, a non-null ``logged_at`` and no duplicate items.
    ``n_train`` and ``n_test`` count the baskets containing the item, and ``rate_in`` and
    ``rate_out`` are the fractions of those that also contain the partner. Test baskets are only
    used for partner lookups, so no pairs are generated for them.
    """
    baskets = materialize(
        item_sets.select("line_id", to_date("logged_at").alias("day"), "items")
    )
    last_day = baskets.agg(F.max(unix_date("day"))).first()[0] or 0
    is_test = unix_date("day") > last_day - test_days
    partners = materialize(
        top_cooccurring_items(baskets.where(~is_test), k=1).drop("place")
    )

    basket_items = baskets.select("line_id", "day", explode("items").alias("item"))
    item_counts = basket_items.groupBy("item").agg(
        count_if(~is_test).alias("n_train"), count_if(is_test).alias("n_test")
    )
    test_items = basket_items.where(is_test).drop("day")
    predicted = join_by_group(test_items, partners, ["item"], spread_by="line_id")
    hits = predicted.join(
        test_items.toDF("line_id", "partner"), ["line_id", "partner"], "left_semi"
    )
    hit_counts = hits.groupBy("item").agg(count("*").alias("n_met"))
    train_rate = (col("n") / col("n_train")).alias("rate_in")
    test_rate = try_divide(zeroifnull("n_met"), "n_test").alias("rate_out")
    joined = partners.join(item_counts, "item").join(hit_counts, "item", "left")
    return joined.select("item", "partner", "n_train", "n_test", train_rate, test_rate)


def pair_rules(item_sets: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute support, confidence and lift for pairwise association rules in both directions.

    Baskets must not contain duplicate items. Pairs in fewer than ``min_baskets`` are excluded.
    """
    baskets = materialize(item_sets.select("items"))
    n_baskets = baskets.count()
    item_sets = ensure_parallelism(baskets)
    is_frequent = col("n") >= min_baskets
    items = materialize(count_items(item_sets).where(is_frequent))
    pairs = materialize(count_pairs(item_sets).where(is_frequent))

    rules = _symmetrise_pairs(pairs, "given_item", "then_item").withColumnRenamed(
        "n", "n_both"
    )
    rules = join_by_group(
        rules, items.toDF("given_item", "n_given"), ["given_item"], "then_item"
    )
    rules = join_by_group(
        rules, items.toDF("then_item", "n_then"), ["then_item"], "given_item"
    )
    confidence = col("n_both") / col("n_given")
    return rules.withColumns(
        {
            "support": col("n_both") / n_baskets,
            "confidence": confidence,
            "lift": confidence / (col("n_then") / n_baskets),
        }
    )


def frequent_itemsets(
    item_sets: DataFrame, min_support: float = 0.005, min_baskets: int = 5
) -> DataFrame:
    """Mine all frequent itemsets, returning their sorted ``items``, ``n`` and ``support``.

    Baskets must not contain duplicate items. Itemsets grow by one item per pass. Each occurrence
    of a frequent itemset keeps the remaining suffix of its basket, so only extensions present in
    the data are counted and the subsets of a basket are never enumerated.
    """
    baskets = materialize(item_sets.select("items"))
    n_baskets = baskets.count()
    item_sets = ensure_parallelism(baskets)
    is_frequent = col("n") >= max(
        min_baskets, min_count_for_share(min_support, n_baskets)
    )
    # Safe to collect: at most (mean basket size / min_support) items are frequent at any data size.
    singletons = count_items(item_sets).where(is_frequent).toArrow()
    levels = [
        baskets.sparkSession.createDataFrame(singletons).selectExpr(
            "array(item) AS items", "n"
        )
    ]

    pruned = filter_items(item_sets, singletons["item"].to_pylist())
    basket_counts = pruned.groupBy(sort_array("items").alias("rest")).agg(
        count("*").alias("n")
    )
    occurrences = _extend_itemsets(
        materialize(basket_counts).withColumn("items", F.slice("rest", 1, 0))
    )
    while True:
        candidates = _extend_itemsets(occurrences)
        frequent = materialize(
            candidates.groupBy("items").agg(F.sum("n").alias("n")).where(is_frequent)
        )
        levels.append(frequent)
        # Apriori property: a frequent (k + 1)-itemset requires k + 1 frequent k-itemsets.
        if frequent.offset(len(levels)).isEmpty():
            return reduce(DataFrame.union, levels).withColumn(
                "support", col("n") / n_baskets
            )
        extensible = candidates.where(size("rest") > 0)
        occurrences = materialize(
            join_by_group(extensible, frequent, ["items"], "rest", "left_semi")
        )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Emit a row per item in ``rest``, appending it to ``items`` and leaving the suffix in ``rest``."""
    return occurrences.select("*", posexplode("rest").alias("index", "item")).select(
        array_append("items", col("item")).alias("items"),
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        "n",
    )


def _symmetrise_pairs(pairs: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Emit each pair of distinct items in both directions: (a, b) and (b, a)."""
    a, b = col("item_a"), col("item_b")
    directions = [
        struct(x.alias(first_col), y.alias(second_col)) for x, y in ((a, b), (b, a))
    ]
    return pairs.where(a != b).select(inline(array(*directions)), "n")
