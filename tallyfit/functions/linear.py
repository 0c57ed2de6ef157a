"""Feature, scoring and misclassification expressions for linear classifiers.

A design is a list of feature columns with the bias first. A model table holds the matching weights
in the columns ``w0``, ``w1`` and so on, which keeps scoring inside Spark's generated code.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_prepend,
    col,
    get,
    lit,
    nanvl,
    signum,
    size,
    when,
)

# Fitted weights and scores below this magnitude are rounding error and are treated as zero.
FIT_TOLERANCE = 1e-9

# The squared radius of the circle that separates the two classes of ring-shaped data.
RING_RADIUS_SQUARED = 0.6


def is_finite(*names: str) -> Column:
    """Check that none of the columns is null, NaN or infinite."""
    return reduce(operator.and_, (F.abs(name) < math.inf for name in names))


def is_finite_vector(vector: Column | str, length: Column | int) -> Column:
    """Check that an array consists of exactly ``length`` finite values. A null element gives null."""
    conditions = (
        ~array_contains(vector, value) for value in (math.nan, math.inf, -math.inf)
    )
    return reduce(operator.and_, conditions, size(vector) == length)


def is_valid_label(name: str = "y") -> Column:
    """Check that a column holds one of the two class labels, 1 or -1."""
    return col(name).isin(1.0, -1.0)


def linear_design(x1: str = "x1", x2: str = "x2") -> list[Column]:
    """Return the features (1, x1, x2)."""
    return [lit(1.0), col(x1), col(x2)]


def quadratic_design(x1: str = "x1", x2: str = "x2") -> list[Column]:
    """Return the features (1, x1, x2, x1*x2, x1^2, x2^2), with the linear features first."""
    bias, a, b = linear_design(x1, x2)
    return [bias, a, b, a * b, a * a, b * b]


def with_bias(vector: Column | str) -> Column:
    """Prepend a bias term of 1 to a feature array."""
    return array_prepend(vector, 1.0)


def vector_design(vector: str, length: int) -> list[Column]:
    """Return a bias term followed by the elements of an array column."""
    return [lit(1.0), *(get(vector, index) for index in range(length))]


def weight_names(width: int, prefix: str = "w") -> list[str]:
    """Return the names of a model table's weight columns."""
    return [f"{prefix}{index}" for index in range(width)]


def named_weights(weights: Sequence[Column], prefix: str = "w") -> dict[str, Column]:
    """Map weight column names to expressions, for use with ``withColumns``."""
    return dict(zip(weight_names(len(weights), prefix), weights))


def score(
    design: Sequence[Column], weights: Sequence[Column | float] | None = None
) -> Column:
    """Compute the dot product with ``weights`` or the row's ``w`` columns, summing left to right."""
    if weights is None:
        weights = [col(name) for name in weight_names(len(design))]
    return reduce(operator.add, (x * w for x, w in zip(design, weights, strict=True)))


def sign(value: Column) -> Column:
    """Return the sign as 1 or -1, or 0 for zero and for a value that overflowed to NaN."""
    return signum(nanvl(value, lit(0.0))).cast("int")


def is_misclassified(
    value: Column, label: Column | str = "y", tolerance: float = 0.0
) -> Column:
    """Check whether a score disagrees with its label. A zero score is an error for both classes."""
    label = col(label) if isinstance(label, str) else label
    # Spark orders NaN above every number, so an overflowed score would otherwise count as correct.
    return nanvl(label * value, lit(0.0)) <= tolerance


def snap_to_zero(weight: Column) -> Column:
    """Set a fitted weight to exactly zero if it is within rounding error of zero."""
    return when(F.abs(weight) < FIT_TOLERANCE, 0.0).otherwise(weight)


def line_through(px: Column, py: Column, qx: Column, qy: Column) -> list[Column]:
    """Return the unnormalized weights of the line through the points p and q."""
    return [py * qx - px * qy, qy - py, px - qx]


def ring_label(
    x1: str = "x1", x2: str = "x2", radius_squared: float = RING_RADIUS_SQUARED
) -> Column:
    """Return 1 for points outside a circle centered on the origin, -1 inside it and 0 on it."""
    a, b = col(x1), col(x2)
    return sign(a * a + b * b - radius_squared)
