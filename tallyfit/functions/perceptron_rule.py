"""The perceptron update rule, applied to a bounded number of examples within a Spark task.

Updates are sequential, so they cannot be written efficiently as a Spark expression. Each example
is represented by its update step ``y * x``. It is misclassified unless ``weights . step > 0``, and
a misclassification adds the step to the weights.
"""

import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

Vector = Sequence[float]

# Below this many groups, looping over each group is faster than vectorizing across them.
_MIN_BATCH_GROUPS = 24
# Maximum padded steps per batch of groups, since vectorized training copies them several times.
_MAX_BATCH_STEPS = 1 << 17
# A scalar loop over this many examples takes about as long as one vectorized NumPy search.
_LOOP_STEPS = 128

TRAINING_STATE_TYPE = (
    "struct<weights: array<double>, n_updates: bigint, n_epochs: int, converged: boolean,"
    " cursor: bigint, corrected: boolean, strayed: boolean>"
)


class TrainingState(NamedTuple):
    """Resumable training state of a single perceptron."""

    weights: Vector
    n_updates: int = 0
    n_epochs: int = 0
    converged: bool = False
    # Mid-epoch state: the last sort key processed, and whether the weights were updated.
    cursor: int | None = None
    corrected: bool = False
    # Whether training paused because the weight vector reached its maximum rotation angle.
    strayed: bool = False


def epoch_sort_keys(
    ids: np.ndarray, epoch: np.ndarray | int, seed: int | None
) -> np.ndarray:
    """Return the sort keys for an epoch's examples: the ids, or pseudorandom keys if seeded.

    Seeded keys use the SplitMix64 output function, which is bijective, so keys never collide.
    """
    if seed is None:
        return ids
    stream = np.atleast_1d(epoch).astype(np.uint64) + (seed << 32) % 2**64
    keys = ids.view(np.uint64) + stream * 0x9E3779B97F4A7C15
    keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
    keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
    return (keys ^ keys >> 31).view(np.int64)


def iter_weight_updates(
    weights: Vector, steps: np.ndarray
) -> Iterator[tuple[int, Vector]]:
    """Scan the steps once, yielding the position and updated weights for each misclassification.

    Uses a scalar loop while errors are frequent. After an error-free block, a vectorized search
    skips to the next error.
    """
    start = 0
    while start < steps.shape[1]:
        previous_weights = weights
        block = zip(*steps[:, start : start + _LOOP_STEPS].tolist())
        for position, weights in _iter_updates_scalar(weights, block):
            yield start + position, weights
        start += _LOOP_STEPS
        if weights is previous_weights:
            start = _find_next_misclassified(weights, steps, start)


def _iter_updates_scalar(
    weights: Vector, steps: Iterable[Vector]
) -> Iterator[tuple[int, Vector]]:
    if len(weights) == 3:
        # Fast path for the common case of 2D points, which runs several times faster unrolled.
        w0, w1, w2 = weights
        for position, (s0, s1, s2) in enumerate(steps):
            if not w0 * s0 + w1 * s1 + w2 * s2 > 0.0:
                w0, w1, w2 = w0 + s0, w1 + s1, w2 + s2
                yield position, (w0, w1, w2)
        return
    for position, step in enumerate(steps):
        if not reduce(operator.add, map(operator.mul, weights, step)) > 0.0:
            weights = tuple(map(operator.add, weights, step))
            yield position, weights


def _find_next_misclassified(weights: Vector, steps: np.ndarray, start: int) -> int:
    """Search blocks of doubling size, summing left to right to match the scalar loop exactly."""
    block_size = 8 * _LOOP_STEPS
    while start < steps.shape[1]:
        block = steps[:, start : start + block_size]
        is_correct = reduce(operator.add, map(operator.mul, weights, block)) > 0.0
        if not is_correct.all():
            return start + int(is_correct.argmin())
        start = start + block_size
        block_size = 2 * block_size
    return start


def resume_training(
    state: TrainingState,
    ids: np.ndarray,
    steps: np.ndarray,
    seed: int | None,
    last_epoch: int,
    last_key: int | None = None,
    max_angle: float | None = None,
) -> TrainingState:
    """Train until an epoch has no errors or ``last_epoch`` ends. ``steps`` has one row per feature.

    The examples may be a subset of their group that either ends at ``last_key`` in the current
    epoch, or omits examples guaranteed to be classified correctly until the weights have rotated
    by ``max_angle``. Training pauses when either limit is reached.
    """
    weights, n_updates, epoch, converged, cursor, updated, _ = state
    initial_direction = _unit_vector(weights) if max_angle else None
    order = None
    while not converged and epoch < last_epoch:
        if order is None or seed is not None or len(order) < len(ids):
            keys = epoch_sort_keys(ids, epoch, seed)
            order = keys.argsort()
            if cursor is not None:
                order = order[keys[order] > cursor]
            sorted_steps = steps.take(order, axis=1)
        for position, weights in iter_weight_updates(weights, sorted_steps):
            n_updates, updated = n_updates + 1, True
            if max_angle and not _angle(initial_direction, weights) < max_angle:
                current_key = int(keys[order[position]])
                return TrainingState(
                    weights, n_updates, epoch, False, current_key, updated, strayed=True
                )
        if last_key is not None:
            return TrainingState(weights, n_updates, epoch, False, last_key, updated)
        epoch = epoch + 1
        converged = not updated
        cursor = None
        updated = False
    return TrainingState(weights, n_updates, epoch, converged)


def train_groups(
    initial_weights: np.ndarray,
    sizes: np.ndarray,
    ids: np.ndarray,
    steps: np.ndarray,
    seed: int | None,
    max_epochs: int,
) -> list[TrainingState]:
    """Train one perceptron per group. Each group's examples must be complete and contiguous."""
    offsets, results = sizes.cumsum() - sizes, {}
    for groups in _batch_groups_by_size(sizes):
        positions = np.arange(sizes[groups].max())
        valid_mask = positions < sizes[groups, None]
        indices = (offsets[groups, None] + positions) * valid_mask
        padded = steps.take(indices, axis=1) * valid_mask
        states = _train_groups_vectorized(
            initial_weights[groups], ids[indices], padded, valid_mask, seed, max_epochs
        )
        for group, state in zip(groups.tolist(), states):
            group_slice = slice(offsets[group], offsets[group] + sizes[group])
            results[group] = resume_training(
                state, ids[group_slice], steps[:, group_slice], seed, max_epochs
            )
    return [results[group] for group in range(len(sizes))]


def _batch_groups_by_size(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield bounded batches of similarly sized groups. An oversized group gets its own batch."""
    size_buckets = np.ceil(np.log2(sizes))
    for bucket in np.unique(size_buckets):
        groups = np.flatnonzero(size_buckets == bucket)
        batch_size = max(_MAX_BATCH_STEPS // sizes[groups].max(), 1)
        yield from np.array_split(groups, math.ceil(len(groups) / batch_size))


def _train_groups_vectorized(
    initial_weights: np.ndarray,
    ids: np.ndarray,
    steps: np.ndarray,
    valid_mask: np.ndarray,
    seed: int | None,
    max_epochs: int,
) -> Iterator[TrainingState]:
    """Train similarly sized groups as one vectorized batch while enough remain unconverged.

    Shorter groups are padded with zero steps, which are always misclassified but leave the
    weights unchanged.
    """
    weights = initial_weights.T.copy()
    n_padding = np.sum(~valid_mask, axis=1)
    n_updates, n_epochs = np.zeros((2, len(initial_weights)), dtype=np.int64)
    converged = np.zeros(len(initial_weights), dtype=bool)
    for epoch in range(max_epochs):
        active = np.flatnonzero(~converged)
        if len(active) < _MIN_BATCH_GROUPS:
            break
        order = epoch_sort_keys(ids[active], epoch, seed).argsort()
        active_weights = weights.take(active, axis=1)
        n_errors = -n_padding[active]
        sorted_steps = steps.reshape(len(steps), -1).take(
            order.T + active * ids.shape[1], axis=1
        )
        for step in sorted_steps.swapaxes(0, 1):
            misclassified = ~(reduce(operator.add, active_weights * step) > 0.0)
            active_weights += step * misclassified
            n_errors += misclassified
        weights[:, active], converged[active], n_epochs[active] = (
            active_weights,
            n_errors == 0,
            epoch + 1,
        )
        n_updates[active] += n_errors
    return map(
        TrainingState,
        *(field.tolist() for field in (weights.T, n_updates, n_epochs, converged))
    )


def _unit_vector(weights: Vector) -> Vector:
    norm = math.hypot(*weights) or math.nan
    return [weight / norm for weight in weights]


def _angle(direction: Vector, weights: Vector) -> float:
    """Return the angle to a unit vector, using chord length to preserve precision at small angles."""
    half_chord = math.dist(direction, _unit_vector(weights)) / 2
    return math.pi if half_chord > 1 else 2 * math.asin(half_chord)
