"""Corpus preparation for language model training: extract, filter, deduplicate, encode and pack.

The operators take DataFrames with ``doc_id`` (bigint) and ``text`` columns. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
