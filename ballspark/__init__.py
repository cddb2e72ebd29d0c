"""Product popularity and outlier-tolerant k-center clustering on Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
