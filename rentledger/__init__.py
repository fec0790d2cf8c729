"""Spark pipelines that turn scraped rental listings into a typed history table, market metrics and forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Arrow UDFs by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
