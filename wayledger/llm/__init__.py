"""Operators that turn a table of documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle executor-side code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
