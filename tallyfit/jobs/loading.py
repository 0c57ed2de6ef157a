"""Ingestion jobs that load raw lines into tables and record skipped or rejected input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyfit.operators import counts, transactions, words
from tallyfit.operators.skew import join_by_group
from tallyfit.sources.count_files import read_count_lines
from tallyfit.sources.keyed_table import KeyedTable
from tallyfit.sources.results import write_all, write_table
from tallyfit.sources.scratch import materialize, scratch_scope
from tallyfit.sources.tables import Paths
from tallyfit.sources.text_files import read_folder, read_lines, list_skipped_files
from tallyfit.sources.versions import new_output


def store_text_lines(
    lines: DataFrame,
    output: str,
    replace: bool = False,
    skipped_files: DataFrame | None = None,
) -> DataFrame:
    """Write the non-blank ``file_name`` and ``line`` rows and return per-file statistics.

    Each ``file_name`` in ``skipped_files`` is included with null statistics.
    """
    non_blank = words.drop_blank_lines(lines)
    stats = words.line_statistics(lines, ["file_name"])
    if skipped_files is not None:
        stats = stats.unionByName(skipped_files, allowMissingColumns=True)
    with new_output(lines.sparkSession, output, replace) as folder:
        return write_all(write_table, folder, lines=non_blank, files=stats)["files"]


def load_text_files(
    spark: SparkSession, folder: str, output: str, replace: bool = False
) -> DataFrame:
    """Load a folder of text files into a table of non-blank lines and return per-file statistics.

    Spark cannot read files and folders whose names start with ``_`` or ``.``, so they are listed
    with null statistics. Zero-byte files are not listed.
    """
    lines = read_folder(spark, folder)
    skipped_files = list_skipped_files(spark, folder)
    return store_text_lines(lines, output, replace, skipped_files)


def load_transactions(
    spark: SparkSession, inputs: Paths, output: str, replace: bool = False
) -> DataFrame:
    """Load transaction files, quarantine rejected lines and return line counts by status."""
    lines = read_lines(spark, inputs)
    audit = lines.groupBy(transactions.line_status().alias("status")).agg(
        count("*").alias("n")
    )
    with new_output(spark, output, replace) as folder:
        tables = write_all(
            write_table,
            folder,
            transactions=transactions.parse_transactions(lines),
            quarantine=transactions.rejected_lines(lines),
            audit=audit,
        )
    return tables["audit"]


def merge_count_lines(
    lines: DataFrame, output: str, replace: bool = False
) -> DataFrame:
    """Write the per-``folder`` counts to a single table and quarantine malformed lines."""
    merged = counts.merge_counts(lines)
    malformed = counts.filter_malformed_lines(lines)
    with new_output(lines.sparkSession, output, replace) as folder:
        return write_all(write_table, folder, counts=merged, quarantine=malformed)[
            "counts"
        ]


def merge_count_folders(
    spark: SparkSession, inputs: Paths, output: str, replace: bool = False
) -> DataFrame:
    """Merge folders of count files into a single table and quarantine malformed lines."""
    return merge_count_lines(read_count_lines(spark, inputs), output, replace)


def add_count_folders(spark: SparkSession, inputs: Paths, output: str) -> DataFrame:
    """Add completed folders of count files to the running totals, loading each exactly once."""
    totals = CountTotals(spark, output)
    totals.load(read_count_lines(spark, inputs))
    return totals.read()


class CountTotals:
    """Running totals per key over all the count folders loaded so far.

    The table also holds a marker row (``is_receipt``) for each loaded folder. Totals and markers
    are committed in one version, so a load can be interrupted or retried without double counting.
    """

    _SCHEMA = "is_receipt boolean, name string, n bigint, n_folders bigint, last_folder string"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, self._SCHEMA, key=["is_receipt", "name"])

    def read(self) -> DataFrame:
        """Return the total ``n``, folder count and maximum folder name per ``count_key``."""
        totals = self._table.read().where(~col("is_receipt"))
        return totals.drop("is_receipt").withColumnRenamed("name", "count_key")

    def loaded_folders(self) -> DataFrame:
        """Return the names of the folders already included in the totals."""
        return (
            self._table.read().where("is_receipt").select(col("name").alias("folder"))
        )

    @scratch_scope()
    def load(self, lines: DataFrame) -> None:
        """Load complete folders from ``folder`` and ``line`` rows, skipping any already loaded."""
        new_lines = join_by_group(
            lines, self.loaded_folders(), ["folder"], "line", "left_anti"
        )
        new_counts = materialize(counts.merge_counts(new_lines))
        increments = new_counts.select(
            lit(False).alias("is_receipt"),
            col("count_key").alias("name"),
            "n",
            lit(1).alias("n_folders"),
            col("folder").alias("last_folder"),
        )
        totals = (
            increments.unionByName(self._table.read(matching=increments))
            .groupBy("is_receipt", "name")
            .agg(
                F.sum("n").alias("n"),
                F.sum("n_folders").alias("n_folders"),
                F.max("last_folder").alias("last_folder"),
            )
        )
        markers = new_counts.select(
            lit(True).alias("is_receipt"), col("folder").alias("name")
        )
        self._table.upsert(
            totals.unionByName(markers.distinct(), allowMissingColumns=True)
        )
