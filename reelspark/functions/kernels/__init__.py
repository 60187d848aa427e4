"""Numerical kernels that a task runs on one bounded block of vectors or on one user's state.

Spark handles joins and partitioning; these functions only multiply, solve and merge. They are pickled
by value with each job, so executors need NumPy, pandas and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
