"""Text preprocessing for language-model training: extraction, filtering, deduplication, formatting and mixing.

Operators take and return DataFrames. Unless documented otherwise, they preserve all input rows and columns, and
overwrite any input column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
