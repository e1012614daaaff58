"""Preparation of text corpora for training language models.

Each operator module takes and returns DataFrames; ``queries`` holds the runnable
jobs over a folder of stored tables. The package is shipped to the executors by
value, so they need only NumPy, Arrow and the libraries an operator names.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
