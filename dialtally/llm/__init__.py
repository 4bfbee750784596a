"""Text corpus preparation for language model training: filter, deduplicate, mix and pack.

This subpackage depends on the library's shared helpers; nothing else in the library depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
