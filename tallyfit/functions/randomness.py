"""Deterministic pseudorandom values.

Each value is a hash of a seed, a namespace and the row's id columns. Unlike ``rand``, it is stable
across row ordering, partitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftright, xxhash64

DEFAULT_SEED = 42


def random_key(seed: int, namespace: str, *id_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit key. Different namespaces give independent keys."""
    return xxhash64(lit(f"{namespace}:{seed}"), *id_cols)


def unit_interval(key: Column | str) -> Column:
    """Map a random key to [0, 1), preserving order."""
    return shiftright(key, 11) / 2.0**53 + 0.5
