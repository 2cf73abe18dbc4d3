"""Numerical kernels that run on executors, one batch or tile of rows at a time.

These modules depend only on NumPy and Arrow and are pickled by value with each task, so executors
do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
