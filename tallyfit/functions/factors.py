"""Small least-squares problems inside tasks, kept as QR factors (Demmel et al. 2012).

A factor is any matrix that gives every weight vector the same squared error as the rows
``[x, y]`` that it stands for. A single row is one, stacking two gives that of their union, and a
QR decomposition shrinks one to a square. Unlike sums of products, this does not square the
condition number, so fits stay accurate with large offsets and outlying rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

# Rounding noise as a share of the strongest direction, whatever the number of rows.
_RANK_TOLERANCE_PER_FEATURE = 4e-15

# Features are limited to this size, which leaves room for the length of any number of them.
_MAX_FEATURE_MAGNITUDE = 1e290
# Short blocks, merged as a tree, keep rounding errors from growing with the number of rows.
_SQUARES_PER_BLOCK = 8
# Padding and decomposing make many copies, so factors are taken about this many values at a time.
_MAX_BATCH_VALUES = 1 << 16


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """View the values of an Arrow column of lists as a matrix of doubles."""
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, width)


def as_vectors(matrix: np.ndarray, heights: np.ndarray | None = None) -> pa.Array:
    """Turn a matrix into an Arrow column with one list per row, or per run of ``heights`` rows."""
    first_rows = (
        np.arange(len(matrix) + 1)
        if heights is None
        else np.append(0, heights.cumsum())
    )
    return pa.ListArray.from_arrays(
        (first_rows * matrix.shape[1]).astype(np.int32), matrix.ravel()
    )


def clip_features(rows: np.ndarray) -> np.ndarray:
    """Bring features that overflowed, such as the square of 1e200, back to a finite size."""
    return rows.clip(-_MAX_FEATURE_MAGNITUDE, _MAX_FEATURE_MAGNITUDE)


def reduce_factors(
    rows: np.ndarray, heights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce factors that lie one after another until none has more rows than columns."""
    ends = heights.cumsum()
    lasts = np.flatnonzero(np.diff(ends * rows.shape[1] // _MAX_BATCH_VALUES))
    parts = map(
        _reduce_factors_batched,
        np.split(rows, ends[lasts]),
        np.split(heights, lasts + 1),
    )
    shrunk_rows, shrunk_heights = zip(*parts)
    return np.concatenate(shrunk_rows), np.concatenate(shrunk_heights)


def _reduce_factors_batched(
    rows: np.ndarray, heights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows, width = clip_features(rows), rows.shape[1]
    block = _SQUARES_PER_BLOCK * width
    while (is_tall := heights > width).any():
        n_blocks = -(-heights // block)
        was_tall = np.repeat(is_tall, heights)
        blocks = _pad_with_zero_rows(
            rows[was_tall], heights[is_tall], n_blocks[is_tall] * block
        )
        squares = np.linalg.qr(blocks.reshape(-1, block, width), mode="r")
        heights = np.where(is_tall, n_blocks * width, heights)
        shrunk = np.empty((heights.sum(), width))
        is_new = np.repeat(is_tall, heights)
        shrunk[is_new], shrunk[~is_new] = squares.reshape(-1, width), rows[~was_tall]
        rows = shrunk
    return rows, heights


def stack_square_factors(rows: np.ndarray, heights: np.ndarray) -> np.ndarray:
    """Factors that lie one after another, as a stack of square ones."""
    width = rows.shape[1]
    return _pad_with_zero_rows(
        *reduce_factors(rows, heights), np.full(len(heights), width)
    ).reshape(-1, width, width)


def decompose(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal columns that span what a matrix can predict, and the shortest weights for each.

    Works on a stack too. Columns beyond the rank have zero weights, so ``weights @ columns.T`` is
    the pseudo-inverse. The rank is decided after scaling every feature to unit length, so a
    feature measured in small units is not mistaken for a dependent one.
    """
    length = np.hypot.reduce(features, axis=-2)[..., None]
    length = np.where(length > 1 / _MAX_FEATURE_MAGNITUDE, length, 1.0)
    columns, strength, axes = np.linalg.svd(features / length.mT, full_matrices=False)
    spanned = (
        strength > _RANK_TOLERANCE_PER_FEATURE * features.shape[-1] * strength[..., :1]
    )

    # The shortest weights lie in the span of the rows, in the original units. QR finds it to full
    # accuracy if the longest features come first.
    order = np.argsort(-length, axis=-2)
    basis, triangle = np.linalg.qr(np.take_along_axis(axes.mT * length, order, axis=-2))
    basis = np.take_along_axis(basis, np.argsort(order, axis=-2), axis=-2)
    usable = spanned & (np.diagonal(triangle, axis1=-2, axis2=-1) != 0)
    leading = np.where(usable[..., None, :], triangle, np.eye(features.shape[-1]))
    shortest = (basis * usable[..., None, :]) @ np.linalg.inv(leading).mT

    weights = np.where(
        spanned.all(axis=-1)[..., None, None], axes.mT / length, shortest
    )
    return columns, weights / np.where(spanned, strength, np.inf)[..., None, :]


def min_norm_solution(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The shortest weights of least squared error, for one matrix or for each of a stack."""
    columns, weights = decompose(features)
    shares = columns.mT @ labels[..., None]
    # Labels that cancel out must give exactly zero, since a score's sign counts however small.
    noise = (
        _RANK_TOLERANCE_PER_FEATURE * np.hypot.reduce(labels, axis=-1)[..., None, None]
    )
    return np.nan_to_num(weights @ np.where(np.abs(shares) > noise, shares, 0.0))[
        ..., 0
    ]


def solve_factors(factors: pa.Array, n_features: int, n_used: int) -> np.ndarray:
    """Per flattened factor, a row with its shortest solution, using only the leading features."""
    width = n_features + 1
    solutions = np.empty((len(factors), n_used))
    step = max(_MAX_BATCH_VALUES // width**2, 1)
    for first in range(0, len(factors), step):
        some = factors.slice(first, step)
        squares = stack_square_factors(
            as_matrix(some, width), some.value_lengths().to_numpy() // width
        )
        solutions[first : first + step] = min_norm_solution(
            squares[..., :n_used], squares[..., -1]
        )
    return solutions


def matrix_vector_product(matrix: np.ndarray, vector: Column) -> Column:
    """Multiply every row's vector by one small matrix."""

    @arrow_udf(ArrayType(DoubleType()))
    def multiply(vectors: pa.Array) -> pa.Array:
        return as_vectors(clip_features(as_matrix(vectors, matrix.shape[1])) @ matrix.T)

    return multiply(vector)


def _pad_with_zero_rows(
    rows: np.ndarray, heights: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Lengthen each run of rows with zero rows, which change no squared error."""
    padded = np.zeros((wanted.sum(), rows.shape[1]))
    added = wanted - heights
    padded[np.arange(len(rows)) + np.repeat(added.cumsum() - added, heights)] = rows
    return padded
