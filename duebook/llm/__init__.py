"""Text corpus preprocessing for language model training.

Every operator takes DataFrames and returns one. ``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
