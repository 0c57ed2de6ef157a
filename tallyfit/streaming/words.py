"""Streaming word counts over text with the columns ``line`` and ``logged_at``."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, window

from tallyfit.functions.text import ALLOWED_INITIALS
from tallyfit.operators import words
from tallyfit.operators.sketches import update_word_summary
from tallyfit.streaming.job import StreamJob, upsert_stream, result_table


def hourly_initial_counts(
    lines: DataFrame, folder: str, letters: str = ALLOWED_INITIALS
) -> StreamJob:
    """Count words by hourly window and first letter. Lines without a timestamp are skipped."""
    timestamped_lines = lines.where(col("logged_at").isNotNull())
    windowed_lines = timestamped_lines.withColumn(
        "hour_start", window("logged_at", "1 hour")["start"]
    )
    schema = "hour_start timestamp_ntz, initial string, n bigint"
    table = result_table(lines, folder, schema, key=["hour_start", "initial"])
    counts = words.count_initials(windowed_lines, ["hour_start"], letters=letters)
    return upsert_stream(counts, folder, table)


def word_totals(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain each word's running count and its first-seen and last-seen timestamps."""
    totals = (
        words.explode_lowercase_words(lines, ["logged_at"])
        .groupBy("word")
        .agg(
            count("*").alias("n"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    schema = "word string, n bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"
    return upsert_stream(
        totals, folder, result_table(lines, folder, schema, key=["word"])
    )


def frequent_words(
    lines: DataFrame, folder: str, min_share: float = 0.001, n_counters: int = 4_000
) -> StreamJob:
    """Track heavy hitters (at least ``min_share`` of all words) with a fixed number of counters.

    Counts are never overestimated and are underestimated by at most ``n_words / n_counters``.
    """
    schema = "id int, n_words bigint, counters array<struct<word: string, n_estimate: bigint>>"
    table = result_table(lines, folder, schema, key=["id"])

    def update_summary(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return update_word_summary(table.read(), batch_df, n_counters).withColumn(
            "id", lit(0)
        )

    def read_frequent_words() -> DataFrame:
        counters = table.read().select(inline("counters"), "n_words")
        return counters.where(col("n_estimate") >= min_share * col("n_words"))

    return replace(
        upsert_stream(lines.select("line"), folder, table, update_summary),
        read=read_frequent_words,
    )
