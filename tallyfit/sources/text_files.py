"""Read UTF-8 text files into DataFrames with one row per line.

Lines end with LF, CR or CRLF, and a byte order mark at the start of a file is stripped.
As usual in Spark, files and folders whose names start with ``_`` or ``.`` are ignored.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, substr, url_decode

from tallyfit.sources.files import Files
from tallyfit.sources.tables import Paths, as_list


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, folders or glob patterns as rows of ``file_path`` and ``line``."""
    return spark.read.text(as_list(paths)).select(
        "_metadata.file_path", col("value").alias("line")
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively as rows of ``file_name`` (a relative path) and ``line``."""
    prefix = Files(spark, folder).absolute(folder).rstrip("/") + "/"
    # Spark reports file paths as URIs, where "+" is a literal plus sign, not an encoded space.
    encoded_path = regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return spark.read.text(folder, recursiveFileLookup=True).select(
        substr(path, lit(len(prefix) + 1)).alias("file_name"),
        col("value").alias("line"),
    )


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative ``file_name`` of each path ``read_folder`` skips, excluding empty files."""
    files = Files(spark, folder)
    prefix = files.absolute(folder).rstrip("/") + "/"
    names = pa.array(
        [path.removeprefix(prefix) for path in files.hidden_below(folder)], "string"
    )
    return spark.createDataFrame(pa.table({"file_name": names}))
