"""Movie-rating analytics on Spark: a CSV lake, a validated warehouse, marts, streams and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
