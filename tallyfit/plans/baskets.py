"""Queries for transaction parsing, market basket analysis and count files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from tallyfit.jobs import counting, loading, studies
from tallyfit.operators import associations, pair_search, pairs, sketches, transactions
from tallyfit.operators.skew import ensure_parallelism
from tallyfit.sources.results import publish_table
from tallyfit.sources.scratch import new_folder
from tallyfit.sources.tables import read_table, table_path


def parse_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse valid lines into transaction IDs and item lists, and publish the result."""
    parsed = transactions.parse_transactions(_read_lines(spark, data_dir))
    transactions_df = parsed.select(
        "line_id", "txn_id", "items", size("items").alias("n_items")
    )
    return publish_table(transactions_df, "transactions", output)


def transaction_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed lines with their rejection reason."""
    rejects = transactions.rejected_lines(
        _read_lines(spark, data_dir).drop("logged_at")
    )
    return publish_table(rejects, "quarantine", output)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and duplicate deliveries by shop and status (ok, blank or malformed)."""
    return transactions.audit_lines(_read_lines(spark, data_dir), ["shop"])


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item pairs per line, so that totals can be traced to their source lines."""
    return pairs.pairs_per_basket(_read_distinct_baskets(spark, data_dir), ["line_id"])


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the co-occurrences of each item pair."""
    return pairs.count_pairs(_read_baskets(spark, data_dir))


def top_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent item pair."""
    return pair_search.top_pairs(_read_baskets(spark, data_dir), k=1).drop("place")


def order_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 part pairs most often ordered together, comparing part keys as strings."""
    order_lines = read_table(spark, data_dir, "lineitem")
    return pair_search.top_pairs_of_rows(order_lines, "l_orderkey", "l_partkey", k=20)


def top_pairs_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's three most frequent pairs and their share of its pair occurrences."""
    return pair_search.top_pairs_by_group(_read_baskets(spark, data_dir), ["shop"], k=3)


def pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association rules for item pairs that occur in at least five baskets."""
    return associations.pair_rules(
        transactions.as_item_sets(_read_distinct_baskets(spark, data_dir))
    )


def item_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three co-occurring items for each item."""
    return associations.top_cooccurring_items(
        transactions.drop_empty_items(_read_baskets(spark, data_dir))
    )


def partner_backtest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest each item's top co-occurring item, holding out the latest week."""
    lines_path = table_path(data_dir, "basket_lines")
    return studies.partner_backtest(
        spark, lines_path, output or new_folder(spark, "partner-backtest")
    )


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basket size distribution and the share of pairs from the largest baskets."""
    return pairs.size_profile(
        transactions.parse_transactions(_read_lines(spark, data_dir))
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all itemsets that occur in at least five baskets and have at least 0.5% support."""
    item_sets = transactions.as_item_sets(_read_distinct_baskets(spark, data_dir))
    return associations.frequent_itemsets(item_sets).select(
        array_join("items", " ").alias("itemset"),
        size("items").alias("n_items"),
        "n",
        "support",
    )


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with at least 0.04% of all occurrences, using a bounded number of counters."""
    frequent_pairs = pair_search.frequent_pairs(
        _read_baskets(spark, data_dir), min_share=0.0004
    )
    return frequent_pairs.withColumnRenamed("n", "n_estimate")


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate item and pair cardinality per shop, to size a full pair count."""
    return sketches.estimate_distinct_pairs(_read_baskets(spark, data_dir), ["shop"])


def write_counts_tsv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the item counts as TSV files and read them back."""
    counts = associations.count_items(_read_baskets(spark, data_dir))
    return counting.export_counts(
        counts, "item", output or new_folder(spark, "item-counts")
    )


def merge_count_parts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each folder's count files into one stored table, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "count_lines")
    return loading.merge_count_lines(
        lines, output or new_folder(spark, "merged-counts")
    )


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_lines")


def _read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid lines as baskets, including duplicate deliveries."""
    return transactions.parse_transactions(
        ensure_parallelism(_read_lines(spark, data_dir))
    )


def _read_distinct_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid lines as baskets, deduplicated by ``line_id``."""
    return transactions.parse_transactions(
        transactions.deduplicate_lines(_read_lines(spark, data_dir))
    )
