"""Operators that turn a crawled corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators read only the columns
they require, so inputs may include extra columns with any name. The rest of the library does not
depend on this package.

Executor-side functions are pickled by value. Executors therefore need NumPy, PyArrow, pandas,
xxhash and tokenizers installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
