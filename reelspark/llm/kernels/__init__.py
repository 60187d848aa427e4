"""Executor-side kernels that process one bounded batch of texts, signatures or vectors.

These modules are pickled by value with each job, so executors need their third-party dependencies
installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
