"""Kernels that the corpus operators run inside Spark tasks, each on one bounded block of rows.

Kernels are pickled by value with the task, so executors need NumPy and Arrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
