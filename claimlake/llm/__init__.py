"""Preparing text corpora for language-model training: deduplication, decontamination, filters, mixing and search.

Spark partitions and shuffles the work; inside a task, NumPy handles one bounded block of rows at a time.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
