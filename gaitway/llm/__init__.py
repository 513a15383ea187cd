"""Text corpus preparation for language-model training: filtering, deduplication, scoring, tokenising and archiving."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only the third-party dependencies installed, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
