"""A Spark lakehouse for fitness activities: raw data ingestion, typed tables and analytics."""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
