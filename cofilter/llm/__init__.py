"""Operators that turn a raw corpus into training data for language models.

The package is pickled by value, so executors need its third-party libraries but not its code.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
