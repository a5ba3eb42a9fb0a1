"""Prepare text corpora for language-model training: filtering, deduplication, scoring, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
