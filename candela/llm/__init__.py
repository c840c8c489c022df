"""Operators that prepare text and vectors for model training.

Functions that run in Python workers are sent with each job instead of being
imported there, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
