"""Planar spatial analytics on Spark DataFrames, for comparing segmentations of slide images."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle Arrow functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
