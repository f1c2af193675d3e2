"""Prepare text corpora for training language models: filter, deduplicate, score, search and pack.

The rest of ``ledgerload`` does not depend on this package. See its ``README.md`` for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
