"""Validation filters for example and model tables.

Examples have a unique ``example_id``, a ``phase`` and a label ``y``. Points have the features
``x1`` and ``x2``. The fitting and scoring operators expect rows that passed these filters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, max_by, nullif, size, when

from tallyfit.functions import linear

TRAIN, TEST = "train", "test"


def in_phase(*phases: str) -> Column:
    """Return a predicate matching rows in any of the given phases."""
    return col("phase").isin(*phases)


def filter_finite_points(examples: DataFrame) -> DataFrame:
    """Return rows where both ``x1`` and ``x2`` are finite."""
    return examples.where(linear.is_finite("x1", "x2"))


def filter_labelled_points(examples: DataFrame) -> DataFrame:
    """Return rows with finite features and a label of 1 or -1."""
    return filter_finite_points(examples).where(linear.is_valid_label())


def filter_finite_vectors(
    examples: DataFrame, vector_col: str = "features"
) -> DataFrame:
    """Return rows with a non-empty vector of finite values, regardless of its length."""
    return examples.where(
        linear.is_finite_vector(vector_col, nullif(size(vector_col), lit(0)))
    )


def filter_labelled_vectors(
    examples: DataFrame, length: int, vector_col: str = "features"
) -> DataFrame:
    """Return rows with a vector of exactly ``length`` finite values and a label of 1 or -1."""
    return examples.where(
        linear.is_valid_label() & linear.is_finite_vector(vector_col, length)
    )


def get_valid_models(models: DataFrame, width: int = 3) -> DataFrame:
    """Keep models with exactly ``width`` finite weights and unpack ``weights`` into columns."""
    weight_cols = linear.named_weights(
        [get("weights", index) for index in range(width)]
    )
    valid_df = models.where(linear.is_finite_vector("weights", width))
    return valid_df.withColumns(weight_cols).drop("weights")


def get_latest_models(models: DataFrame, width: int = 3) -> DataFrame:
    """Return the valid model with the highest ``model_id`` for each run."""
    latest_weights = [
        max_by(name, "model_id").alias(name) for name in linear.weight_names(width)
    ]
    by_run = get_valid_models(models, width).groupBy("run_id")
    return by_run.agg(F.max("model_id").alias("model_id"), *latest_weights)


def compute_target_lines(runs: DataFrame) -> DataFrame:
    """Compute weights and a ``degenerate`` flag for the line through each run's points p and q.

    The weights and flag are null unless all four coordinates are finite.
    """
    coordinate_cols = ("px", "py", "qx", "qy")
    px, py, qx, qy = map(col, coordinate_cols)
    line_exprs = linear.named_weights(linear.line_through(px, py, qx, qy))
    line_exprs["degenerate"] = (px == qx) & (py == qy)
    all_finite = linear.is_finite(*coordinate_cols)
    columns = (when(all_finite, expr).alias(name) for name, expr in line_exprs.items())
    return runs.select("run_id", *columns)
