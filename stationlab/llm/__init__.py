"""Operators for preparing large text corpora for language-model training.

Functions that run inside tasks are shipped to the executors by value, so these
need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
