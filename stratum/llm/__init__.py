"""Operators that prepare large text corpora for training language models.

Functions of this package travel to the executors with each job, so the
executors need NumPy and PyArrow but no copy of the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
