"""Least-squares classifiers trained on an entire table with a ``features`` array column.

Each pass processes row batches with NumPy on the executors, and Spark merges the results. The data
collected to the driver scales with the model size, not the row count. All weight vectors start
with the bias term, which is not included in the feature arrays.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from tallyfit.functions import factors
from tallyfit.functions.linear import FIT_TOLERANCE, with_bias
from tallyfit.operators.least_squares import combine_factors, merge_factors
from tallyfit.sources.scratch import materialize

# Approximate limit on the number of weights, and of scores, held in memory per classification task.
_MAX_VALUES_PER_BATCH = 4_000_000


def most_common_length(df: DataFrame) -> int:
    """Return the most common ``features`` length (smallest on ties), or 0 for empty input."""
    length_counts_df = df.groupBy(size("features").alias("length")).count()
    mode_row = length_counts_df.orderBy(desc("count"), "length").first()
    return mode_row.length if mode_row else 0


def fit_least_squares(examples: DataFrame, length: int) -> tuple[np.ndarray, int]:
    """Return the minimum-norm least-squares weights for ``length`` features and the row count."""
    factor, n_train = _compute_factor(examples, length, col("y"))
    return factors.min_norm_solution(factor[:, :-1], factor[:, -1]), n_train


def score(weights: np.ndarray) -> Column:
    """Score each row's ``features`` with a single weight vector of any length."""
    return factors.matrix_vector_product(np.atleast_2d(weights), _features_with_bias())[
        0
    ]


def fit_one_vs_rest(
    examples: DataFrame, length: int, label_col: str = "label"
) -> DataFrame:
    """Fit a one-vs-rest least-squares model per class, returning ``n_class`` and ``weights``.

    With orthonormalized features, a class's fit is twice the sum of its rows minus the sum of all
    rows, so the cost is not multiplied by the number of classes.
    """
    factor, _ = _compute_factor(examples, length, lit(1.0))
    basis, whitening = factors.decompose(factor[:, :-1])
    whitened_features = posexplode(
        factors.matrix_vector_product(whitening.T, _features_with_bias())
    ).alias("pos", "value")
    sums = examples.select(label_col, whitened_features).groupBy(label_col, "pos")
    sums = sums.agg(count("*").alias("n"), F.sum("value").alias("value"))
    class_sums = sort_array(collect_list(struct("pos", "value")))["value"]
    classes_df = sums.groupBy(label_col).agg(
        F.max("n").alias("n_class"), class_sums.alias("own")
    )
    coefficients = zip_with(
        "own",
        lit(basis.T @ factor[:, -1]),
        lambda class_sum, total: 2 * class_sum - total,
    )
    return classes_df.select(
        label_col,
        "n_class",
        factors.matrix_vector_product(whitening, coefficients).alias("weights"),
    )


def classify(
    df: DataFrame,
    models: DataFrame,
    length: int,
    weights_per_block: int = _MAX_VALUES_PER_BATCH,
) -> DataFrame:
    """Add ``best_score`` and the ``predicted`` label, using models with ``label`` and ``weights``.

    The prediction is the smallest label scoring within ``FIT_TOLERANCE`` of the best. Input rows
    are not shuffled. Models are sent to the executors in bounded blocks, with one pass per block.
    """
    n_blocks = max(math.ceil(models.count() * (length + 1) / weights_per_block), 1)
    candidates_type = (
        f"array<struct<score: double, label: {dict(models.dtypes)['label']}>>"
    )
    candidates_df = df.withColumn("_leaders", array().cast(candidates_type))
    for block_id in range(n_blocks):
        block = models.where(
            pmod(xxhash64("label"), lit(n_blocks)) == block_id
        ).toArrow()
        if len(block):
            candidates = concat(
                "_leaders", _top_scoring_models(block, length, candidates_type)
            )
            candidates_df = (
                materialize(candidates_df) if block_id else candidates_df
            ).withColumn("_leaders", candidates)
    top_candidates = F.filter(
        "_leaders", lambda x: x.score >= col("best_score") - FIT_TOLERANCE
    )
    scored_df = candidates_df.withColumn("best_score", array_max("_leaders.score"))
    return scored_df.withColumn("predicted", array_min(top_candidates["label"])).drop(
        "_leaders"
    )


def _features_with_bias() -> Column:
    return with_bias(col("features").cast("array<double>"))


def _compute_factor(
    examples: DataFrame, length: int, label: Column
) -> tuple[np.ndarray, int]:
    augmented_row = array_append(_features_with_bias(), label).alias("factor")
    factors_df = examples.select(lit(1).cast("bigint").alias("n_train"), augmented_row)
    merged = merge_factors(
        combine_factors(factors_df, length + 1, []), length + 1, []
    ).toArrow()
    factor = factors.as_matrix(merged["factor"].combine_chunks(), length + 2)
    (square_factor,) = factors.stack_square_factors(factor, np.array([len(factor)]))
    return square_factor, sum(merged["n_train"].to_pylist())


def _top_scoring_models(models: pa.Table, length: int, return_type: str) -> Column:
    """Return the scores and labels of models within ``FIT_TOLERANCE`` of each row's best score."""
    labels = models["label"].combine_chunks()
    weights = factors.as_matrix(models["weights"].combine_chunks(), length + 1)
    chunk_size = max(_MAX_VALUES_PER_BATCH // len(labels), 1)

    def score_chunk(vectors: pa.Array) -> pa.Array:
        scores = (
            factors.clip_features(factors.as_matrix(vectors, length + 1)) @ weights.T
        )
        is_candidate = scores >= scores.max(axis=1, keepdims=True) - FIT_TOLERANCE
        fields = [
            pa.array(scores[is_candidate]),
            labels.take(np.nonzero(is_candidate)[1]),
        ]
        offsets = np.append(0, is_candidate.sum(axis=1).cumsum()).astype(np.int32)
        candidates = pa.StructArray.from_arrays(fields, ["score", "label"])
        return pa.ListArray.from_arrays(offsets, candidates)

    def score_batch(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), chunk_size)
        return pa.concat_arrays(
            [score_chunk(vectors.slice(start, chunk_size)) for start in starts]
        )

    return arrow_udf(score_batch, return_type)(_features_with_bias())
