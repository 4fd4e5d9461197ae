"""Ordered per-key processing of readings and messages on PySpark, in batch and streaming modes."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
