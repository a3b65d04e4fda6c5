"""Operators for preparing text, chat and embedding tables for training."""

import sys

from pyspark import cloudpickle

# Functions sent to Python workers carry their code, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
