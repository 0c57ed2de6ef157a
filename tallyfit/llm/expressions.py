"""Helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, so the optimizer cannot inline it into each loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def constant(value: object, data_type: str) -> Column:
    """Build a nested literal that adds a single query plan node regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)
