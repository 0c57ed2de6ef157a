"""Queries that train and evaluate a classifier per run, with per-run and aggregate metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfit.functions.linear import linear_design, quadratic_design, ring_label
from tallyfit.jobs import report
from tallyfit.jobs import studies as jobs
from tallyfit.operators import studies, validation
from tallyfit.operators.examples import (
    TRAIN,
    filter_finite_points,
    in_phase,
    filter_labelled_points,
)
from tallyfit.sources.scratch import new_folder
from tallyfit.sources.tables import read_table, table_path

# Number of leading quadratic features used by each feature set.
FEATURE_SETS = {"linear": 3, "quadratic": 6}


def evaluate_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update count and test error of a zero-initialized perceptron per line run."""
    return studies.evaluate_perceptrons(_read_line_examples(spark, data_dir))


def evaluate_warm_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return perceptron updates and test error per line run, using a least-squares warm start."""
    return studies.evaluate_perceptrons(
        _read_line_examples(spark, data_dir), warm_start=True
    )


def evaluate_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares fit, errors and planned training size for each line run."""
    results = studies.evaluate_least_squares(
        _read_line_examples(spark, data_dir), linear_design()
    )
    return studies.with_train_size(results, read_table(spark, data_dir, "line_runs"))


def evaluate_noisy_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear fit and errors for each ring run."""
    return studies.evaluate_least_squares(
        _read_ring_examples(spark, data_dir), linear_design()
    )


def evaluate_quadratic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quadratic fit and errors for each ring run."""
    return studies.evaluate_least_squares(
        _read_ring_examples(spark, data_dir), quadratic_design()
    )


def perceptron_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return zero-initialized perceptron results with the means for each training size."""
    output = output or new_folder(spark, "perceptron-study")
    return jobs.perceptron_study(spark, *_line_paths(data_dir), output)


def warm_perceptron_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return least-squares-initialized perceptron results with the means for each training size."""
    output = output or new_folder(spark, "warm-perceptron-study")
    results = jobs.perceptron_study(
        spark, *_line_paths(data_dir), output, warm_start=True
    )
    return results.drop("n_test")


def least_squares_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return mean in-sample and out-of-sample errors of linear least squares by training size."""
    output = output or new_folder(spark, "least-squares-study")
    return jobs.least_squares_study(spark, *_line_paths(data_dir), output)


def noisy_linear_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize the error of linear fits on the ring runs."""
    output = output or new_folder(spark, "noisy-linear-study")
    return jobs.noisy_linear_study(spark, table_path(data_dir, "ring_examples"), output)


def quadratic_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit one quadratic decision boundary across all ring runs and return its six weights."""
    output = output or new_folder(spark, "quadratic-fit")
    return jobs.quadratic_fit(spark, table_path(data_dir, "ring_examples"), output)


def quadratic_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a quadratic decision boundary per ring run and return the mean weights and test error."""
    output = output or new_folder(spark, "quadratic-study")
    return jobs.quadratic_study(spark, table_path(data_dir, "ring_examples"), output)


def study_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a combined report of all studies. Pass an existing ``output`` to resume."""
    return report.study_report(
        spark, data_dir, output or new_folder(spark, "study-report")
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of a quadratic fit by training set size."""
    return validation.learning_curve(
        _read_ring_examples(spark, data_dir), quadratic_design(), ["run_id"]
    )


def cross_validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select linear or quadratic features for each ring run by five-fold cross-validation."""
    train_df = _read_ring_examples(spark, data_dir).where(in_phase(TRAIN))
    return validation.cross_validate(
        train_df, quadratic_design(), FEATURE_SETS, ["run_id"]
    )


def label_noise_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate linear and quadratic fits as increasing noise flips the true ring labels."""
    points = filter_finite_points(read_table(spark, data_dir, "ring_examples"))
    noiseless_df = points.withColumn("y", ring_label().cast("double")).where(
        col("y") != 0
    )
    return validation.label_noise_sweep(
        noiseless_df, quadratic_design(), FEATURE_SETS, ["run_id"]
    )


def _read_line_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled_points(read_table(spark, data_dir, "line_examples"))


def _read_ring_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled_points(read_table(spark, data_dir, "ring_examples"))


def _line_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "line_examples"), table_path(data_dir, "line_runs")
