"""Preparing text corpora for training language models: extract, filter, deduplicate, score, mix.

The subpackage uses the library's general helpers, and nothing else in the library depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
