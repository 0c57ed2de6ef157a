"""Scoring and evaluation of per-group linear models.

``models`` has the grouping columns ``by`` and one weight column per feature of ``design``. Its
other column names must not collide with those of the examples. A group may have several models.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from tallyfit.functions import linear
from tallyfit.operators.examples import TEST, TRAIN, in_phase
from tallyfit.operators.skew import join_by_group

Design = Sequence[Column]


def predict(examples: DataFrame, design: Design, weights: Sequence[float]) -> DataFrame:
    """Add the linear ``score`` for one weight vector, and its sign as ``prediction``."""
    scored = examples.withColumn("score", linear.score(design, weights))
    return scored.withColumn("prediction", linear.sign(col("score")))


def predict_by_group(
    examples: DataFrame, models: DataFrame, design: Design, by: Sequence[str]
) -> DataFrame:
    """Join each example to every model of its group and add ``score`` and ``prediction``."""
    joined = join_by_group(examples, models, by, spread_by="example_id")
    return predict(
        joined, design, [col(name) for name in linear.weight_names(len(design))]
    )


def phase_errors(tolerance: float = 0.0) -> list[Column]:
    """Build aggregates for counts (``n_train``, ``n_test``) and errors (``e_in``, ``e_out``)."""
    error = linear.is_misclassified(col("score"), tolerance=tolerance).cast("double")
    train_error = when(in_phase(TRAIN), error)
    test_error = when(in_phase(TEST), error)
    return [
        count(train_error).alias("n_train"),
        count(test_error).alias("n_test"),
        avg(train_error).alias("e_in"),
        avg(test_error).alias("e_out"),
    ]


def evaluate(
    examples: DataFrame,
    models: DataFrame,
    design: Design,
    by: Sequence[str],
    tolerance: float = 0.0,
) -> DataFrame:
    """Add the ``phase_errors`` metrics to every model whose group has training or test examples."""
    models = models.drop("n_train")
    scored = predict_by_group(examples.where(in_phase(TRAIN, TEST)), models, design, by)
    return scored.groupBy(models.columns).agg(*phase_errors(tolerance))


def count_errors(
    scored: DataFrame, by: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Return each group's row count ``n``, misclassified count ``n_wrong`` and ``error`` rate."""
    is_error = linear.is_misclassified(col("score"), tolerance=tolerance)
    counts = scored.groupBy(*by).agg(
        count("*").alias("n"), count_if(is_error).alias("n_wrong")
    )
    return counts.withColumn("error", try_divide("n_wrong", "n"))


def mean_weights(models: DataFrame, width: int, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_models`` and the element-wise mean of the model weights for each group."""
    means = [avg(name).alias(name) for name in linear.weight_names(width)]
    return models.groupBy(*by).agg(count("*").alias("n_models"), *means)
