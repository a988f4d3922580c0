"""Train, evaluate and update implicit-feedback recommendation models on Spark."""

import sys

from pyspark import cloudpickle

from tacit.settings import BASELINE, Settings

# Pickle task functions by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["BASELINE", "Settings"]
