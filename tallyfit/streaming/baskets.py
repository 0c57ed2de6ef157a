"""Streaming jobs for raw transaction lines with at-least-once delivery."""

from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, to_date, when

from tallyfit.functions.text import is_blank
from tallyfit.operators import pairs, transactions
from tallyfit.operators.pair_search import pair_order
from tallyfit.operators.ranking import top_k_per_group
from tallyfit.sources.keyed_table import KeyedTable
from tallyfit.sources.scratch import materialize
from tallyfit.streaming.deliveries import deduplicate_by_id
from tallyfit.streaming.job import StreamJob, upsert_stream, result_table


def ingest_transactions(lines: DataFrame, folder: str) -> StreamJob:
    """Append each ``line_id`` once to ``lines/table=transactions`` or ``lines/table=quarantine``.

    Both are partitions of one Parquet sink, so the input is read once and each batch commits to
    both atomically. Read them through ``lines``, where Spark tracks the committed files. Blank
    lines are dropped. The job's result lists the lines of both tables with their status.
    """
    spark = lines.sparkSession
    path = join(folder, "lines")
    classified_df = transactions.classify_lines(
        deduplicate_by_id(lines.where(~is_blank("line")), "line_id")
    )
    table = when(col("status") == transactions.OK, "transactions").otherwise(
        "quarantine"
    )
    routed_df = classified_df.withColumn("table", table)
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("table")
        .options(path=path, checkpointLocation=join(folder, "checkpoint", "lines"))
    )

    def read_result() -> DataFrame:
        sink_df = spark.read.schema(routed_df.schema).parquet(path)
        return sink_df.select(
            "line_id", "status", "txn_id", array_size("items").alias("n_items")
        )

    return StreamJob(spark, [writer], read_result)


def daily_top_pair(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain the most frequent item pair per day. Lines without a timestamp are dropped.

    The job also stores daily pair counts. Each micro-batch reads only those for its own dates.
    """
    schema = "log_date date, item_a string, item_b string, n bigint"
    date_key = ["log_date"]
    pair_key = ["log_date", "item_a", "item_b"]
    top_pair_table = result_table(lines, folder, schema, key=date_key)
    count_table = KeyedTable(
        lines.sparkSession, join(folder, "pairs"), schema, pair_key, seek_by=date_key
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        baskets = materialize(
            transactions.parse_transactions(batch_df).select("log_date", "items")
        )
        if batch_id >= count_table.next_version():
            prev_counts = count_table.read(
                matching=pairs.pair_occurrences(baskets, date_key)
            )
            count_table.upsert(
                pairs.count_pairs(baskets, date_key, earlier=prev_counts), batch_id
            )
        # Counts only increase, so a day's top pair is either the stored one or one just updated.
        candidates = count_table.newest_changes().unionByName(
            top_pair_table.read(matching=baskets)
        )
        return top_k_per_group(candidates, date_key, pair_order(), 1)

    dated_lines = lines.select(
        "line_id", to_date("logged_at").alias("log_date"), "line"
    )
    deduplicated_lines = deduplicate_by_id(
        dated_lines.dropna(subset="log_date"), "line_id"
    )
    return upsert_stream(deduplicated_lines, folder, top_pair_table, process_batch)
