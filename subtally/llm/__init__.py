"""Preparing text corpora for training language models: filtering, deduplication and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the array kernels with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
