"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Its task code is pickled by value, so executors
need numpy, pyarrow and xxhash but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
