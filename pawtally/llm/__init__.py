"""Operators that turn a text corpus into training data for language models.

Each takes DataFrames and returns a DataFrame; `queries` applies them to the tables in a data
directory. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
