"""Input table readers with explicit schemas to avoid the cost of schema inference."""

import json
from collections.abc import Sequence
from posixpath import join, split

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from tallyfit.sources.files import Files

Paths = str | Sequence[str]

_POINT_SCHEMA = (
    "example_id bigint, run_id bigint, phase string, x1 double, x2 double, y double"
)

SCHEMAS = {
    "text_lines": "line_id bigint, file_name string, logged_at timestamp_ntz, line string",
    "basket_lines": "line_id bigint, shop string, logged_at timestamp_ntz, line string",
    "count_lines": "line_id bigint, folder string, file_name string, line string",
    "line_runs": "run_id bigint, train_size int, px double, py double, qx double, qy double",
    "line_examples": f"{_POINT_SCHEMA}, logged_at timestamp_ntz",
    "stored_models": "model_id bigint, run_id bigint, weights array<double>",
    "ring_examples": _POINT_SCHEMA,
    "wide_examples": "example_id bigint, phase string, features array<double>, y double",
    "tosses": (
        "toss_id bigint, series_id bigint, coin_id bigint, heads boolean, logged_at timestamp_ntz"
    ),
    "bag_draws": "draw_id bigint, bag_id bigint, first_black boolean, second_black boolean",
    "target_vectors": "target_id bigint, labels array<int>",
    "hypotheses": "hypothesis string, labels array<int>",
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}

# Expected vector dimensions in wide_examples and embeddings.
WIDE_FEATURES = 16
EMBEDDING_LENGTH = 64


def as_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder under ``data_dir``."""
    return join(data_dir, f"{name}.parquet")


def read_files(spark: SparkSession, name: str, paths: Paths) -> DataFrame:
    """Read Parquet files using the named table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(*as_list(paths))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_files(spark, name, table_path(data_dir, name))


def fingerprint_files(spark: SparkSession, paths: Paths) -> str:
    """Return JSON with the URIs, file count and a fingerprint of file paths, sizes and mtimes."""
    files = spark.read.format("binaryFile").load(
        as_list(paths), recursiveFileLookup=True
    )
    fingerprint = bit_xor(xxhash64("path", "length", "modificationTime"))
    n_files, hex_digest = files.agg(count("*"), F.hex(fingerprint)).first()
    uris = [Files(spark, path).uri(path) for path in as_list(paths)]
    return json.dumps({"paths": uris, "n_files": n_files, "fingerprint": hex_digest})


def stream_files(
    spark: SparkSession, name: str, path: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet folder or single file as a stream using the named table's schema.

    Each micro-batch reads new files oldest first, up to ``bytes_per_batch`` (unlimited by default).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if Files(spark, path).is_file(path):
        # The file source requires a folder or a glob, so wrap the file name in a glob pattern.
        folder, file_name = split(path)
        path = join(folder, "{" + file_name + "}")
    return reader.parquet(path)
