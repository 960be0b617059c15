"""Operators for preparing language-model training data."""

import sys

from pyspark import cloudpickle

# Python functions of this package travel with the Spark tasks that run them, so
# executors need the third-party libraries but no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
