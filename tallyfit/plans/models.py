"""Queries that apply and evaluate user-supplied models."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.linear import quadratic_design
from tallyfit.operators import examples, model_audit, scoring
from tallyfit.sources.tables import read_table

# Manually chosen quadratic feature weights that approximate the ring's decision boundary.
RING_HYPOTHESIS_WEIGHTS = (-1.0, -0.05, 0.08, 0.13, 1.5, 1.5)


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify every ring point with a fixed weight vector."""
    points = examples.filter_finite_points(read_table(spark, data_dir, "ring_examples"))
    scored = scoring.predict(points, quadratic_design(), RING_HYPOTHESIS_WEIGHTS)
    return scored.select("example_id", "score", "prediction")


def predict_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify every line point with its run's latest model."""
    scored = model_audit.score_points(
        _read_finite_points(spark, data_dir), _read_latest_models(spark, data_dir)
    )
    return scored.select("example_id", "run_id", "model_id", "score", "prediction")


def classification_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's error rate on its run's training and test points."""
    return model_audit.classification_error(
        _read_labelled_points(spark, data_dir), _read_valid_models(spark, data_dir)
    )


def mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest models' test error by training size, averaged over runs and over rows."""
    runs = read_table(spark, data_dir, "line_runs")
    return model_audit.mean_test_errors(
        _read_labelled_points(spark, data_dir),
        _read_latest_models(spark, data_dir),
        runs,
    )


def mean_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise mean of each run's stored model weights."""
    return scoring.mean_weights(_read_valid_models(spark, data_dir), 3, ["run_id"])


def averaged_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error of each run's averaged model with the mean error of its stored models."""
    return model_audit.averaged_model_error(
        _read_labelled_points(spark, data_dir), _read_valid_models(spark, data_dir)
    )


def noisy_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each latest model's observed error with that implied by true error and label noise."""
    target_lines = examples.compute_target_lines(
        read_table(spark, data_dir, "line_runs")
    )
    points = _read_labelled_points(spark, data_dir)
    latest_models = _read_latest_models(spark, data_dir)
    return model_audit.noisy_error_rate(points, latest_models, target_lines)


def model_selection_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best model by training error and check its generalisation bound."""
    return model_audit.model_selection_bias(
        _read_labelled_points(spark, data_dir), _read_valid_models(spark, data_dir)
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise prediction agreement between each run's models; no labels are required."""
    return model_audit.model_agreement(
        _read_finite_points(spark, data_dir), _read_valid_models(spark, data_dir)
    )


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the points' signed margins under each run's latest model."""
    return model_audit.margin_quantiles(
        _read_labelled_points(spark, data_dir), _read_latest_models(spark, data_dir)
    )


def sampled_error_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latest models' error to within 0.02 from a sample sized by Hoeffding's bound."""
    return model_audit.estimate_error(
        _read_labelled_points(spark, data_dir), _read_latest_models(spark, data_dir)
    )


def _read_finite_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.filter_finite_points(read_table(spark, data_dir, "line_examples"))


def _read_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.filter_labelled_points(read_table(spark, data_dir, "line_examples"))


def _read_valid_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.get_valid_models(read_table(spark, data_dir, "stored_models"))


def _read_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.get_latest_models(read_table(spark, data_dir, "stored_models"))
