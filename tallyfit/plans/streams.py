"""Queries that read a table as a stream, process all available data and return the stored result.

Rerunning with the same ``output`` processes only the files that arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.linear import linear_design, quadratic_design
from tallyfit.operators.examples import (
    TRAIN,
    get_latest_models,
    in_phase,
    filter_labelled_points,
)
from tallyfit.operators.skew import task_count
from tallyfit.sources.scratch import new_folder
from tallyfit.sources.tables import read_table, stream_files, table_path
from tallyfit.streaming import baskets, coins, models, words

_BATCH_BYTES_PER_TASK = 128 << 20


def stream_initial_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words per hour for each allowed initial."""
    lines = _read_stream(spark, data_dir, "text_lines")
    return words.hourly_initial_counts(
        lines, _resolve_output_folder(spark, output)
    ).catch_up()


def stream_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each word's running count and its first-seen and last-seen timestamps."""
    lines = _read_stream(spark, data_dir, "text_lines")
    return words.word_totals(lines, _resolve_output_folder(spark, output)).catch_up()


def stream_frequent_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track frequent words with bounded state, regardless of vocabulary size."""
    lines = _read_stream(spark, data_dir, "text_lines")
    return words.frequent_words(lines, _resolve_output_folder(spark, output)).catch_up()


def stream_transaction_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each transaction line exactly once, quarantining malformed lines."""
    lines = _read_stream(spark, data_dir, "basket_lines")
    return baskets.ingest_transactions(
        lines, _resolve_output_folder(spark, output)
    ).catch_up()


def stream_top_pair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the most frequent item pair for each day."""
    lines = _read_stream(spark, data_dir, "basket_lines")
    return baskets.daily_top_pair(
        lines, _resolve_output_folder(spark, output)
    ).catch_up()


def stream_selection_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the first, minimum and mean heads rate of the coins in each series."""
    tosses = _read_stream(spark, data_dir, "tosses")
    return coins.selection_rates(
        tosses, _resolve_output_folder(spark, output)
    ).catch_up()


def stream_model_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the daily error rate of each run's latest model."""
    points = filter_labelled_points(_read_stream(spark, data_dir, "line_examples"))
    latest_models = get_latest_models(read_table(spark, data_dir, "stored_models"))
    return models.daily_errors(
        points, latest_models, linear_design(), _resolve_output_folder(spark, output)
    ).catch_up()


def stream_least_squares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally fit a quadratic least-squares model for each ring run."""
    points = filter_labelled_points(
        _read_stream(spark, data_dir, "ring_examples")
    ).where(in_phase(TRAIN))
    job = models.least_squares_models(
        points, quadratic_design(), _resolve_output_folder(spark, output)
    )
    return job.catch_up()


def stream_perceptron(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an online perceptron per line run in one pass over all its points, in arrival order."""
    # Files written together are unordered, so the backlog is batched by ID rather than by file.
    path = table_path(data_dir, "line_examples")
    points = filter_labelled_points(stream_files(spark, "line_examples", path))
    return models.online_perceptrons(
        points, linear_design(), _resolve_output_folder(spark, output)
    ).catch_up()


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in size-limited micro-batches, so a restart reprocesses at most one batch."""
    bytes_per_batch = task_count(spark) * _BATCH_BYTES_PER_TASK
    return stream_files(spark, name, table_path(data_dir, name), bytes_per_batch)


def _resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_folder(spark, "stream")
