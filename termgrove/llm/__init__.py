"""Operators that prepare a corpus for training language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
