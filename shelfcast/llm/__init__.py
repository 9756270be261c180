"""Preprocessing of text corpora and embeddings for language model training.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
