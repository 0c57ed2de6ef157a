"""Result writers: Parquet for tables that scale with the input, JSON Lines for reports."""

from collections.abc import Callable
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame

from tallyfit.session import run_concurrently
from tallyfit.sources.scratch import new_folder
from tallyfit.sources.versions import new_output


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new Parquet table and read it back to avoid recomputation."""
    path = join(folder, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_report(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new human-readable JSON Lines report and read it back."""
    path = join(folder, name)
    rows.write.json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path, mode="FAILFAST")


def write_all(
    write_fn: Callable[[DataFrame, str, str], DataFrame],
    folder: str,
    **results: DataFrame
) -> dict[str, DataFrame]:
    """Write several named tables or reports concurrently and read them back."""
    spark = next(iter(results.values())).sparkSession
    steps = [partial(write_fn, df, folder, name) for name, df in results.items()]
    return dict(zip(results, run_concurrently(spark, steps)))


def publish_table(
    rows: DataFrame, name: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Atomically publish a single-table output, by default to a new path in the shared folder."""
    spark = rows.sparkSession
    with new_output(spark, output or new_folder(spark, name), replace) as folder:
        return write_table(rows, folder, name)
