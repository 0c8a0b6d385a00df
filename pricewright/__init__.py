"""Retail demand modelling, price recommendation and backtesting on Apache Spark."""

import sys

from pyspark import cloudpickle

from pricewright.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]

# Pickle executor-side helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
