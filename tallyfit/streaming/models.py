"""Streaming jobs that evaluate or train one model per run on labelled points."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tallyfit.functions.linear import weight_names
from tallyfit.operators import least_squares, scoring
from tallyfit.operators.perceptron import fit_perceptrons
from tallyfit.operators.scoring import Design
from tallyfit.operators.skew import null_safe_join, task_count
from tallyfit.sources.scratch import materialize
from tallyfit.streaming.job import (
    StreamJob,
    upsert_stream,
    upsert_stream_in_order,
    result_table,
)

_RUN_KEY = ["run_id"]
_COMMITTED_ROWS_PER_TASK = 2_000_000


def daily_errors(
    points: DataFrame, models: DataFrame, design: Design, folder: str
) -> StreamJob:
    """Maintain the daily error rate of each run's model.

    Points without a timestamp or a model are skipped. Points are joined to models per micro-batch
    because a batch join can split a skewed run across tasks and a streaming join cannot.
    """
    key = ["run_id", "log_date", "model_id"]
    schema = "run_id bigint, log_date date, model_id bigint, n bigint, n_wrong bigint, error double"
    table = result_table(points, folder, schema, key)

    def update_daily_errors(batch_df: DataFrame, batch_id: int) -> DataFrame:
        predictions = scoring.predict_by_group(batch_df, models, design, _RUN_KEY)
        batch_counts = materialize(scoring.count_errors(predictions, key))
        n, n_wrong = F.sum("n"), F.sum("n_wrong")
        return (
            batch_counts.unionByName(table.read(matching=batch_counts))
            .groupBy(key)
            .agg(n.alias("n"), n_wrong.alias("n_wrong"), (n_wrong / n).alias("error"))
        )

    dated_points = points.withColumn("log_date", to_date("logged_at")).dropna(
        subset="log_date"
    )
    return upsert_stream(dated_points, folder, table, update_daily_errors)


def least_squares_models(points: DataFrame, design: Design, folder: str) -> StreamJob:
    """Incrementally fit a least-squares model per run on all points received so far.

    The table stores each run's compact matrix factor alongside its weights, so earlier points
    are neither retained nor reread.
    """
    width = len(design)
    schema = f"run_id bigint, n_train bigint, {_weights(width)}, factor array<double>"
    table = result_table(points, folder, schema, _RUN_KEY)

    def update_models(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_factors = materialize(least_squares.factorise(batch_df, design, _RUN_KEY))
        stored_factors = table.read(matching=batch_factors).select(
            batch_factors.columns
        )
        models = least_squares.merge_factors(
            batch_factors.union(stored_factors), width, _RUN_KEY, {"w": width}
        )
        return least_squares.denoise_weights(models, width)

    job = upsert_stream(points, folder, table, update_models)
    return replace(job, read=lambda: table.read().drop("factor"))


def online_perceptrons(
    points: DataFrame, design: Design, folder: str, rows_per_commit: int | None = None
) -> StreamJob:
    """Train an online perceptron per run, predicting each point once and updating on errors.

    Points are processed in batch order, then by ascending ``example_id``. Large batches are
    committed in ranges of about ``rows_per_commit`` rows, so a restart repeats at most one range.
    """
    weight_cols = weight_names(len(design))
    base_schema = "run_id bigint, n bigint, n_updates bigint, online_error double"
    table = result_table(
        points, folder, f"{base_schema}, {_weights(len(design))}", _RUN_KEY
    )

    def update_models(batch_df: DataFrame) -> DataFrame:
        runs = batch_df.select(_RUN_KEY).distinct()
        stored_models = table.read(matching=runs).withColumnRenamed(
            "n_updates", "earlier_updates"
        )
        initial_models = null_safe_join(runs, stored_models, _RUN_KEY, "left").fillna(
            0, ["n", "earlier_updates", *weight_cols]
        )
        n = col("n") + col("n_train")
        n_updates = col("earlier_updates") + col("n_updates")
        models = fit_perceptrons(
            batch_df, design, _RUN_KEY, initial_models, max_epochs=1
        )
        return models.withColumns(
            {"n": n, "n_updates": n_updates, "online_error": n_updates / n}
        )

    commit_size = (
        rows_per_commit or task_count(points.sparkSession) * _COMMITTED_ROWS_PER_TASK
    )
    return upsert_stream_in_order(
        points, folder, table, update_models, "example_id", commit_size
    )


def _weights(width: int) -> str:
    return ", ".join(f"{name} double" for name in weight_names(width))
