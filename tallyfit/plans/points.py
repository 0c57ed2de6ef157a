"""Queries that prepare training data: features, labels, noise, splits and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyfit.functions import linear
from tallyfit.operators import sampling
from tallyfit.operators.examples import filter_finite_points, compute_target_lines
from tallyfit.sources.tables import WIDE_FEATURES, read_table


def add_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide examples' valid feature vectors with a bias term of 1 prepended."""
    examples = read_table(spark, data_dir, "wide_examples")
    valid_examples = examples.where(linear.is_finite_vector("features", WIDE_FEATURES))
    return valid_examples.select(
        "example_id", linear.with_bias("features").alias("features")
    )


def quadratic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ring points' design matrix: bias, linear, interaction and squared terms."""
    points = filter_finite_points(read_table(spark, data_dir, "ring_examples"))
    features = linear.named_weights(linear.quadratic_design(), "z")
    return points.withColumns(features).select("example_id", "run_id", *features)


def line_from_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights of each run's true decision boundary from its two defining points."""
    return compute_target_lines(read_table(spark, data_dir, "line_runs"))


def radial_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ring points as inside or outside the circle and flag mismatches with stored labels."""
    points = filter_finite_points(read_table(spark, data_dir, "ring_examples"))
    label = linear.ring_label()
    is_mismatch = when(linear.is_valid_label(), col("y") != label)
    return points.select(
        "example_id", "run_id", label.alias("label"), is_mismatch.alias("differs")
    )


def flip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flip exactly 10% of the labels in each run and phase."""
    examples = read_table(spark, data_dir, "line_examples").where(
        linear.is_valid_label()
    )
    labels = examples.select("example_id", "run_id", "phase", "y")
    return sampling.flip_labels(labels, ["run_id", "phase"], "example_id")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign each ring example to the training set (probability 0.7) or the test set."""
    examples = read_table(spark, data_dir, "ring_examples").select(
        "example_id", "run_id"
    )
    return sampling.holdout_split(examples, "example_id")


def shuffle_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's rows in a different random order for each of two epochs."""
    examples = read_table(spark, data_dir, "line_examples").select(
        "example_id", "run_id"
    )
    ranked = sampling.shuffle_rank(examples, ["run_id"], "example_id", n_epochs=2)
    return ranked.select("example_id", "epoch", "run_id", "place")


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample exactly 10% of all line examples without replacement."""
    examples = read_table(spark, data_dir, "line_examples").drop("logged_at")
    return sampling.sample_exact(examples, "example_id")
