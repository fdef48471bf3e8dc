"""Preparing text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
binds them to the tables of a data folder.  Text is white-space separated by
the ASCII characters space, tab, LF, VT, FF and CR throughout, and a NULL text
counts as an empty one.
"""

import sys

from pyspark import cloudpickle

# Tasks receive the functions of this package by value, so executors need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
