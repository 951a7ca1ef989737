"""Operators for building language-model training data: deduplication, quality, filtering, mixing and token output."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the workers by value, so workers need only NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
