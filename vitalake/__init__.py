"""Spark jobs that turn raw public-health files into clean tables, indicators and models."""

import sys

from pyspark import cloudpickle

# Serialize the few Python functions that run inside tasks by value, so this package does not need
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
