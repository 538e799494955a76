"""Preparing text for language-model training: filters, deduplication, tokens, archives, shards.

Every operator takes and returns DataFrames. Python code that runs inside tasks is
shipped to the executors by value, so they need the third-party libraries it uses but
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
