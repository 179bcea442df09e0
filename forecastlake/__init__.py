"""Fetch, store, load, audit and analyse weather forecasts with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers used by tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
