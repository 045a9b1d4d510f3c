"""Institutional ownership analytics on Spark.

Turns managers' quarterly holdings filings, monthly market data and a manager classification into
a security-by-quarter ownership panel, and runs audits, studies and models on top of it.
"""

import sys

from pyspark import cloudpickle

from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build

__all__ = ["DEFAULT_PERIOD", "Build", "Period"]

# Pickle the package by value so that executors can run its Python tasks without installing it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
