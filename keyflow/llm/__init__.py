"""Preparation of text corpora for language-model training, as Spark jobs over whole tables."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
