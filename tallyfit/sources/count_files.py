"""Read and write count files: headerless UTF-8 text with a tab-separated key and count per line."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    substring_index,
    when,
)

from tallyfit.functions import count_lines
from tallyfit.sources.files import Files
from tallyfit.sources.tables import Paths
from tallyfit.sources.text_files import read_lines


def write_counts(
    counts: DataFrame, key_col: str, folder: str, *, quoted: bool = True
) -> None:
    """Write the columns ``key_col`` and ``n`` to a new folder, one file per partition.

    Quoted keys are JSON strings. Disable quoting only for keys without tabs or line breaks.
    """
    counts.select(count_lines.format_line(key_col, "n", quoted=quoted)).write.text(
        folder
    )


def merge_parts(spark: SparkSession, folder: str, target: str) -> None:
    """Concatenate a folder's part files into one file, preserving the table's sort order.

    The parts were sorted and formatted in parallel, so this step only copies bytes.
    """
    files = Files(spark, folder)
    parts = [name for name in files.names(folder) if name.startswith("part-")]
    parts.sort(key=lambda name: int(name.split("-")[1]))
    files.concatenate([join(folder, name) for name in parts], target)


def read_counts(
    spark: SparkSession, paths: Paths, key_col: str, *, quoted: bool = True
) -> DataFrame:
    """Parse count files into the columns ``key_col``, ``n`` and the raw ``result_line``.

    A malformed line fails the read. ``tallyfit.operators.counts`` quarantines such lines instead.
    """
    line = col("line")
    parse_error = raise_error(concat(lit("damaged count line in "), "file_path"))
    count = when(
        count_lines.is_valid_line(line, quoted=quoted), count_lines.parse_count(line)
    )
    return read_lines(spark, paths).select(
        count_lines.parse_key(line, quoted=quoted).alias(key_col),
        count.otherwise(parse_error).alias("n"),
        line.alias("result_line"),
    )


def read_count_lines(spark: SparkSession, folders: Paths) -> DataFrame:
    """Read count folders without validation as ``folder`` (a URI), ``file_name`` and ``line``."""
    return read_lines(spark, folders).select(
        regexp_extract("file_path", "^(.*)/", 1).alias("folder"),
        substring_index("file_path", "/", -1).alias("file_name"),
        "line",
    )
