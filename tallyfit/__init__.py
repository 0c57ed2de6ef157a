"""Counting, sampling statistics and linear classifiers for large tables, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers used in tasks are serialized with them and executors do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
