"""Parse and aggregate count files written by upstream jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyfit.functions.count_lines import parse_count, is_valid_line, parse_key


def merge_counts(lines: DataFrame, by: Sequence[str] = ("folder",)) -> DataFrame:
    """Aggregate valid lines by group and decoded ``count_key`` into ``n`` and ``n_lines``."""
    valid_df = lines.where(is_valid_line("line"))
    parsed_df = valid_df.select(
        *by, parse_key("line").alias("count_key"), parse_count("line").alias("n")
    )
    by_key = parsed_df.groupBy(*by, "count_key")
    return by_key.agg(F.sum("n").alias("n"), count("*").alias("n_lines"))


def filter_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return rows whose ``line`` is non-empty but is not a tab-separated JSON key and count."""
    return lines.where((col("line") != "") & ~is_valid_line("line"))
