"""Preparation of text, vectors and web pages as training data, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them: executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
