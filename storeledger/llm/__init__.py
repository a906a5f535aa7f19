"""Operators that prepare text corpora and embeddings for model training.

Functions that run in Python workers are shipped by value, so executors need no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
