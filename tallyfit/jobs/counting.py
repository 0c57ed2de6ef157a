"""Counting jobs that read text files and write count files."""

from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from tallyfit.functions.text import ALLOWED_INITIALS
from tallyfit.operators import pair_search, transactions, words
from tallyfit.session import run_concurrently
from tallyfit.sources.count_files import merge_parts, read_counts, write_counts
from tallyfit.sources.results import write_table
from tallyfit.sources.scratch import scratch_scope
from tallyfit.sources.tables import Paths
from tallyfit.sources.text_files import read_lines
from tallyfit.sources.versions import new_output

COUNTS_FOLDER = "counts"
RESULT_FILE = "result.tsv"
MALFORMED_TABLE = "malformed"


def count_initials(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    replace: bool = False,
    letters: str = ALLOWED_INITIALS,
) -> DataFrame:
    """Count the words in text files by initial letter.

    Writes count files with quoted keys and a single result file sorted by letter. Returns the
    result file's contents, with columns ``initial``, ``n`` and ``result_line``.
    """
    counts = words.count_initials(read_lines(spark, inputs), letters=letters)
    with new_output(spark, output, replace) as folder:
        return _write_result(counts, "initial", folder, quoted=True)


def count_words(
    spark: SparkSession, inputs: Paths, output: str, replace: bool = False
) -> DataFrame:
    """Count the occurrences of each lowercased word in text files.

    Writes count files with unquoted keys and a single result file sorted by word. Returns the
    result file's contents, with columns ``word`` and ``n``.
    """
    counts = words.count_words(read_lines(spark, inputs))
    with new_output(spark, output, replace) as folder:
        return _write_result(counts, "word", folder, quoted=False).drop("result_line")


@scratch_scope()
def find_top_pair(
    spark: SparkSession, inputs: Paths, output: str, replace: bool = False
) -> DataFrame:
    """Find the most frequently co-occurring item pair in transaction files.

    Malformed lines are written to a separate table with their source file and rejection reason.
    Returns the result file's contents (``pair`` and ``n``), which are empty if there are no pairs.
    """
    lines = read_lines(spark, inputs)
    with new_output(spark, output, replace) as folder:
        search_pairs = partial(
            pair_search.top_pairs, transactions.parse_transactions(lines), k=1
        )
        write_malformed = partial(
            write_table, transactions.rejected_lines(lines), folder, MALFORMED_TABLE
        )
        top_pair_df, _ = run_concurrently(spark, [search_pairs, write_malformed])
        keyed_df = top_pair_df.withColumn("pair", concat_ws(" ", "item_a", "item_b"))
        return _write_result(keyed_df, "pair", folder, quoted=True).drop("result_line")


def export_counts(
    counts: DataFrame, key: str, output: str, replace: bool = False
) -> DataFrame:
    """Write a table of ``key`` and ``n`` as count files with quoted keys, and read them back."""
    with new_output(counts.sparkSession, output, replace) as folder:
        write_counts(counts, key, join(folder, COUNTS_FOLDER))
        return read_counts(counts.sparkSession, join(folder, COUNTS_FOLDER), key)


def _write_result(
    counts: DataFrame, key: str, folder: str, *, quoted: bool
) -> DataFrame:
    spark = counts.sparkSession
    parts_dir = join(folder, COUNTS_FOLDER)
    result_path = join(folder, RESULT_FILE)
    write_counts(counts.orderBy(key), key, parts_dir, quoted=quoted)
    merge_parts(spark, parts_dir, result_path)
    return read_counts(spark, result_path, key, quoted=quoted)
