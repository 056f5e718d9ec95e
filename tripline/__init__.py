"""Turn monthly files of trip records into validated, query-ready tables with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so that its code ships with each task and executors do not need to import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
