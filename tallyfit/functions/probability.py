"""Hoeffding's inequality (Hoeffding, 1963) and other closed-form probabilities."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import exp, expm1, log, log1p, sqrt, when


def hoeffding_bound(epsilon: Column, n: Column) -> Column:
    """Bound the probability that a rate over ``n`` trials deviates by more than ``epsilon``."""
    return 2 * exp(-2 * epsilon * epsilon * n)


def hoeffding_epsilon(n: Column, n_hypotheses: Column, delta: float) -> Column:
    """Return a deviation bound for all ``n_hypotheses`` rates at confidence ``1 - delta``."""
    return sqrt(log(2 * n_hypotheses / delta) / (2 * n))


def hoeffding_sample_size(epsilon: float, delta: float) -> int:
    """Return the sample size to estimate a rate within ``epsilon`` at confidence ``1 - delta``."""
    return math.ceil(math.log(2 / delta) / (2 * epsilon**2))


def prob_at_least_once(p: Column, n_trials: int) -> Column:
    """Compute ``1 - (1 - p)^n_trials`` without losing precision for very small ``p``."""
    return when(p >= 1, 1.0).otherwise(-expm1(n_trials * log1p(-p)))


def normal_density(x: Column, mu: Column, sigma: Column) -> Column:
    """Return the normal density at ``x``, or null where ``sigma`` is zero."""
    z = (x - mu) / sigma
    return when(sigma > 0, exp(-z * z / 2) / (sigma * math.sqrt(2 * math.pi)))
