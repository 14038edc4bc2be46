"""NumPy kernels that run inside Spark tasks, each on one bounded block of rows.

The operators define the blocks and handle all partitioning, shuffling and merging. Kernels are pickled
by value with the task, so executors need NumPy, pandas and Arrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
