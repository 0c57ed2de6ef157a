"""Least-squares classifiers, fitted to an entire table or per group.

A fit needs only a small square factor of its rows (see ``tallyfit.functions.factors``). Like sums,
factors are partially aggregated within each partition before the shuffle and merged after it. A
large group contributes one small row per partition, so its raw rows are never collected.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyfit.functions import linear
from tallyfit.functions.factors import (
    as_matrix,
    as_vectors,
    reduce_factors,
    solve_factors,
)

# A task merges its buffered rows above this size and retains up to a quarter for the next merge.
_BUFFER_BYTES = 8 << 20


def factorise(
    examples: DataFrame,
    feature_cols: Sequence[Column],
    by: Sequence[str] = (),
    label_col: str = "y",
    fit_widths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Compute ``n_train`` and the flattened least-squares ``factor`` for each non-empty group.

    Weight columns are appended for each entry in ``fit_widths``, as in ``merge_factors``.
    """
    augmented_row = (
        array(*feature_cols, label_col).cast("array<double>").alias("factor")
    )
    factors_df = examples.select(
        *by, lit(1).cast("bigint").alias("n_train"), augmented_row
    )
    return merge_factors(
        combine_factors(factors_df, len(feature_cols), by),
        len(feature_cols),
        by,
        fit_widths,
    )


def combine_factors(factors_df: DataFrame, width: int, by: Sequence[str]) -> DataFrame:
    """Merge each group's factors within a partition (map-side combine), without a shuffle."""
    return factors_df.mapInArrow(
        partial(_merge_batches, width, by, False), factors_df.schema
    )


def merge_factors(
    factors_df: DataFrame,
    width: int,
    by: Sequence[str],
    fit_widths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Merge factors of ``width`` features into one per group, summing all other columns.

    Each ``prefix: n_features`` entry in ``fit_widths`` adds weight columns with that prefix,
    fitted to the first ``n_features`` features. If the solution is not unique, as with linearly
    dependent features or too few rows, the minimum-norm solution is used.
    """
    weight_names = [
        linear.weight_names(n_features, prefix)
        for prefix, n_features in (fit_widths or {}).items()
    ]
    weight_fields = [
        StructField(name, DoubleType()) for names in weight_names for name in names
    ]
    partitioned_df = (
        factors_df.repartition(*by).sortWithinPartitions(*by)
        if by
        else factors_df.repartition(1)
    )
    # Solving in a separate step would require a second Python worker for every running task.
    merge_and_solve = partial(_merge_and_solve, width, by, weight_names)
    return partitioned_df.mapInArrow(
        merge_and_solve, StructType([*factors_df.schema, *weight_fields])
    )


def fit_least_squares(
    examples: DataFrame,
    feature_cols: Sequence[Column],
    by: Sequence[str] = (),
    label_col: str = "y",
) -> DataFrame:
    """Fit one model per group, minimising the squared error between scores and labels."""
    return factorise(
        examples, feature_cols, by, label_col, {"w": len(feature_cols)}
    ).drop("factor")


def denoise_weights(models: DataFrame, width: int) -> DataFrame:
    """Set weights that are within rounding error of zero to exactly zero."""
    weight_names = linear.weight_names(width)
    return models.withColumns(
        {name: linear.snap_to_zero(col(name)) for name in weight_names}
    )


def _merge_and_solve(
    width: int,
    by: Sequence[str],
    weights: Sequence[list[str]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge sorted factors and append fitted weight columns for each list of weight names."""
    for merged in _merge_batches(width, by, True, batches):
        for names in weights:
            for name, values in zip(
                names, solve_factors(merged["factor"], width, len(names)).T
            ):
                merged = merged.append_column(name, pa.array(values))
        yield merged


def _merge_batches(
    width: int, by: Sequence[str], is_sorted: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge batches in bounded memory, buffering groups that are likely to appear again.

    For sorted input, the last group is retained so that each group is emitted exactly once.
    For unsorted input, the largest groups are retained.
    """
    n_retained = 1 if is_sorted else max(_BUFFER_BYTES // (32 * (width + 1) ** 2), 1)
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes > _BUFFER_BYTES:
            merged = _merge(pa.concat_batches(buffer), width, by)
            merged = merged if is_sorted else merged.sort_by("n_train")
            yield merged[:-n_retained]
            buffer, n_bytes = [merged[-n_retained:]], 0
    if buffer:
        yield _merge(pa.concat_batches(buffer), width, by)


def _merge(batch: pa.RecordBatch, width: int, by: Sequence[str]) -> pa.RecordBatch:
    """Aggregate a batch to one row per group, in order of first occurrence."""
    group_ids = np.zeros(len(batch), np.int64)
    for name in by:
        group_ids = _dictionary_encode(
            pa.array(group_ids * len(batch) + _dictionary_encode(batch[name]))
        )
    sort_indices = np.argsort(group_ids, kind="stable")
    batch, offsets = batch.take(sort_indices), np.flatnonzero(
        np.diff(group_ids[sort_indices], prepend=-1)
    )

    row_counts = np.add.reduceat(
        batch["factor"].value_lengths().to_numpy() // (width + 1), offsets
    )
    merged = {name: batch[name].take(offsets) for name in by}
    merged["factor"] = as_vectors(
        *reduce_factors(as_matrix(batch["factor"], width + 1), row_counts)
    )
    for name in set(batch.column_names) - set(merged):
        merged[name] = np.add.reduceat(batch[name].to_numpy(), offsets)
    return pa.record_batch({name: merged[name] for name in batch.column_names}).cast(
        batch.schema
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return (
        pc.dictionary_encode(values, null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )
