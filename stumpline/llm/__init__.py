"""Operators for preparing text corpora to train language models.

Functions that run inside Spark's Python workers are shipped by value, so
executors need this package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
