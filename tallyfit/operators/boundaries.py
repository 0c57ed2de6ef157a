"""Iterative training of linear decision boundaries over an entire table.

Examples have a ``features`` array and a label ``y``; the first weight is the bias. Each example is
represented by its signed feature vector ``y * (1, features)``, normalized to unit length. This
preserves which side of any boundary it falls on and prevents outliers from dominating the fit. The
data collected to the driver in each pass scales with the model size, not the row count.
"""

import math
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.functions import factors
from tallyfit.functions.linear import FIT_TOLERANCE
from tallyfit.functions.randomness import DEFAULT_SEED
from tallyfit.operators.least_squares import merge_factors
from tallyfit.sources.scratch import cached

# Multiples of the Newton step evaluated in each pass of fit_separator.
_STEP_SIZES = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0)
# Relative loss changes below this threshold are treated as rounding error.
_LOSS_PRECISION = 1e-12

# Number of distance buckets around a boundary, each extending twice as far as the previous one.
_N_SHELLS = 60
# Line search step sizes in both directions: 16 per doubling, covering all useful scales.
# The grid excludes 0 and 1, where many examples could lie exactly on the boundary.
_DISTANCES = np.exp2((np.arange(-30 * 16, 30 * 16) + 0.5) / 16)
_MOVES = np.concatenate([-_DISTANCES[::-1], _DISTANCES])
_RANDOM_LINES = 16


class Band(NamedTuple):
    """Row count, misclassification count and least-squares factor for a subset of examples."""

    n_train: int
    n_wrong: int
    factor: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray, n_wrong: int) -> "Band":
        return cls(
            len(unit_vectors),
            n_wrong,
            _compute_square_factor(
                np.column_stack([unit_vectors, np.ones(len(unit_vectors))])
            ),
        )

    def joined(self, other: "Band") -> "Band":
        factor = _compute_square_factor(np.vstack([self.factor, other.factor]))
        return Band(self.n_train + other.n_train, self.n_wrong + other.n_wrong, factor)

    def loss(self, weights: np.ndarray) -> float:
        """Return the sum of ``(margin - 1)^2`` over the band."""
        return float(np.sum(self._shortfall(weights) ** 2))

    def correction(self, weights: np.ndarray) -> np.ndarray:
        """Return the minimum-norm weight update that gives a least-squares fit of the band."""
        return factors.min_norm_solution(self.factor[:, :-1], self._shortfall(weights))

    def _shortfall(self, weights: np.ndarray) -> np.ndarray:
        return self.factor[:, -1] - self.factor[:, :-1] @ weights


def fit_separator(
    examples: DataFrame, length: int, target_error: float = 0.002
) -> np.ndarray:
    """Fit weights with an error rate of at most ``target_error`` on linearly separable examples.

    Each pass updates the weights with a least-squares fit to the examples that violate the margin.
    This is Newton's method on the squared hinge loss (Keerthi and DeCoste, 2005), which converges
    in a finite number of passes and needs only a few even when the class margin is narrow. The
    minimum loss is zero for separable classes. Otherwise, training stops at the minimum and
    returns the weights with the fewest misclassifications.
    """
    with cached(examples.select("features", "y")) as df:
        weights = best_weights = np.zeros(length + 1)
        (band,) = _find_margin_violations(df, [weights])
        min_errors, allowed_errors, scale = (
            band.n_wrong,
            target_error * band.n_train,
            1.0,
        )
        while min_errors > allowed_errors:
            loss, newton_step = band.loss(weights), band.correction(weights)
            candidates = [
                weights + scale * step_size * newton_step for step_size in _STEP_SIZES
            ]
            # Doubling keeps examples that are already correctly classified from stalling the fit.
            candidates.append(2 * (weights + newton_step))
            bands = _find_margin_violations(df, candidates)
            error_counts = [candidate_band.n_wrong for candidate_band in bands]
            if min(error_counts) < min_errors:
                min_errors, best_weights = (
                    min(error_counts),
                    candidates[np.argmin(error_counts)],
                )
            losses = list(map(Band.loss, bands, candidates))
            if min(losses) < loss * (1 - _LOSS_PRECISION):
                weights, band, scale = (
                    candidates[np.argmin(losses)],
                    bands[np.argmin(losses)],
                    1.0,
                )
            elif (
                scale * (loss - band.loss(weights + newton_step))
                > loss * _LOSS_PRECISION
            ):
                scale *= min(_STEP_SIZES) / max(_STEP_SIZES)
            else:
                break
    # Scale the weights to an L1 norm below 1 so that scores cannot overflow.
    return np.ldexp(best_weights, -math.frexp(np.abs(best_weights).sum())[1])


def refine_boundary(
    examples: DataFrame,
    initial_weights: np.ndarray,
    min_gain_ratio: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> np.ndarray:
    """Refine least-squares weights to reduce misclassifications on noisy labels.

    Errors far from the boundary are mostly label noise, and fitting them degrades the model. Each
    iteration therefore uses one pass to refit bands of increasing width around the boundary, and
    another to run line searches towards those fits, along each axis and in random directions. The
    search stops when the last two iterations contribute at most ``min_gain_ratio`` of the total
    improvement. The result never has more errors than ``initial_weights``.
    """
    rng = np.random.default_rng(seed)
    axes = np.eye(len(initial_weights))
    norm = max(np.hypot.reduce(initial_weights), 1.0)
    weights, best_weights, min_errors = initial_weights, initial_weights, []
    with cached(examples.select("features", "y")) as df:
        while bands := list(accumulate(_bucket_by_distance(df, weights), Band.joined)):
            if not min_errors or bands[-1].n_wrong < min_errors[-1]:
                best_weights = weights
            min_errors.append(min([bands[-1].n_wrong, *min_errors]))
            if len(min_errors) > 2 and min_errors[-3] - min_errors[
                -1
            ] <= min_gain_ratio * (min_errors[0] - min_errors[-1]):
                break
            # Keep one band per doubling of the example count, limited to the widest bands.
            bands = list({band.n_train.bit_length(): band for band in bands}.values())[
                -8:
            ]
            fits = [band.correction(np.zeros(len(initial_weights))) for band in bands]
            _, whitening = factors.decompose(bands[-1].factor[:, :-1])
            random_directions = (
                rng.standard_normal((_RANDOM_LINES, len(initial_weights))) @ whitening.T
            )
            lines = [
                (weights, direction) for direction in [*fits, *axes, *random_directions]
            ]
            lines += [(fit, axes[0]) for fit in fits]
            weights = norm * _normalize_vectors(
                _line_search(df, _normalize_vectors(np.array(lines)))
            )
    return best_weights


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale the last axis to unit length without overflow, leaving zero vectors unchanged."""
    vectors = vectors / np.maximum(np.abs(vectors).max(axis=-1, keepdims=True), 1e-300)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1.0)


def _compute_square_factor(matrix: np.ndarray) -> np.ndarray:
    return factors.stack_square_factors(matrix, np.array([len(matrix)]))[0]


def _to_signed_features(batch: pa.RecordBatch, width: int) -> np.ndarray:
    y = batch["y"].to_numpy()[:, None]
    return np.hstack(
        [y, y * factors.clip_features(factors.as_matrix(batch["features"], width - 1))]
    )


def _find_margin_violations(df: DataFrame, candidates: list[np.ndarray]) -> list[Band]:
    """Return, per weight vector, the band of examples with margin below 1 and its error count."""

    def compute_bands(signed_features: np.ndarray) -> Iterator[tuple[int, Band]]:
        unit_vectors = _normalize_vectors(signed_features)
        for band_id, margins in enumerate(np.array(candidates) @ unit_vectors.T):
            yield band_id, Band.of(
                unit_vectors[margins < 1], np.count_nonzero(margins <= FIT_TOLERANCE)
            )

    empty_band = Band.of(np.empty((0, len(candidates[0]))), 0)
    return _aggregate_bands(df, len(candidates[0]), compute_bands) or [
        empty_band
    ] * len(candidates)


def _bucket_by_distance(df: DataFrame, weights: np.ndarray) -> list[Band]:
    """Bucket examples by distance from the boundary, nearest first, and count errors in each."""

    def compute_bands(signed_features: np.ndarray) -> Iterator[tuple[int, Band]]:
        unit_vectors = _normalize_vectors(signed_features)
        is_error = ~(signed_features @ weights > FIT_TOLERANCE)
        _, band_ids = np.frexp(
            np.maximum(
                np.abs(unit_vectors @ _normalize_vectors(weights)), 0.5**_N_SHELLS
            )
        )
        for band_id in np.unique(band_ids).tolist():
            yield band_id, Band.of(
                unit_vectors[band_ids == band_id], is_error[band_ids == band_id].sum()
            )

    return _aggregate_bands(df, len(weights), compute_bands)


def _aggregate_bands(
    df: DataFrame,
    width: int,
    compute_bands: Callable[[np.ndarray], Iterator[tuple[int, Band]]],
) -> list[Band]:
    """Merge the bands of all batches by ID in a single pass and return them sorted by ID."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bands: dict[int, Band] = {}
        for batch in batches:
            for band_id, band in compute_bands(_to_signed_features(batch, width)):
                bands[band_id] = (
                    bands[band_id].joined(band) if band_id in bands else band
                )
        for band_id, (n_train, n_wrong, factor) in bands.items():
            columns = [[band_id], [int(n_train)], [int(n_wrong)], [factor.ravel()]]
            yield pa.record_batch(columns, names=["band", *Band._fields])

    schema = "band bigint, n_train bigint, n_wrong bigint, factor array<double>"
    merged_rows = merge_factors(
        df.mapInArrow(aggregate_partition, schema), width, ["band"]
    ).collect()
    return [
        Band(n_train, n_wrong, np.reshape(factor, (width + 1, width + 1)))
        for _, n_train, n_wrong, factor in sorted(merged_rows)
    ]


def _line_search(df: DataFrame, lines: np.ndarray) -> np.ndarray:
    """Return the weights ``origin + step * direction`` with the fewest errors across all lines."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deltas = np.zeros(len(lines) * len(_MOVES), np.int64)
        for batch in batches:
            deltas += _compute_error_deltas(
                _normalize_vectors(_to_signed_features(batch, lines.shape[-1])), lines
            ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(deltas), "change": deltas[deltas != 0]}
        )

    deltas_df = (
        df.mapInArrow(aggregate_partition, "cell bigint, change bigint")
        .groupBy("cell")
        .sum("change")
    )
    cell_indices, cell_deltas = (column.to_numpy() for column in deltas_df.toArrow())
    deltas = np.bincount(cell_indices, cell_deltas, len(lines) * len(_MOVES)).reshape(
        len(lines), -1
    )
    line_index, step_index = np.unravel_index(
        deltas.cumsum(axis=1).argmin(), deltas.shape
    )
    return lines[line_index, 0] + _MOVES[step_index] * lines[line_index, 1]


def _compute_error_deltas(unit_vectors: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Compute error count deltas per line and step. An example flips at most once per line."""
    deltas = np.zeros((len(lines), len(_MOVES)), np.int64)
    for line_deltas, (origin, direction) in zip(deltas, lines):
        margins = unit_vectors @ origin
        slopes = unit_vectors @ direction
        with np.errstate(all="ignore"):
            crossings = np.searchsorted(_MOVES, -margins / slopes)
        line_deltas += np.bincount(crossings, -np.sign(slopes), len(_MOVES) + 1)[
            :-1
        ].astype(np.int64)
        line_deltas[0] += np.count_nonzero(
            (slopes > 0) | (slopes == 0) & (margins <= 0)
        )
    return deltas
