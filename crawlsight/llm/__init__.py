"""Operators that turn crawled text into training data for language models.

Spark handles partitioning, shuffles and joins; numpy and Arrow process bounded batches within
tasks. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
