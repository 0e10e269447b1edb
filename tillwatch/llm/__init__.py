"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Each operator selects only the input columns
it needs, so extra columns never collide with its internal column names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
