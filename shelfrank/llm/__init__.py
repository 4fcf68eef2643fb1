"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Task code is pickled by value, so executors need NumPy, PyArrow and xxhash but not this library.
# It must therefore not reference the library's other subpackages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
