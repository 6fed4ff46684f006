"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator reads an integer ``doc_id`` column and a ``text``
column, ignores all other columns regardless of name, and returns one row per input row. Empty
input produces an empty result, and texts are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
