"""Preparing text corpora for training language models: extraction, filtering, deduplication, mixing and packaging.

Operators take DataFrames and the names of their input columns. Other columns are ignored,
regardless of name. Unless an operator documents otherwise, IDs are integers, rows with a null ID
are skipped, and null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
