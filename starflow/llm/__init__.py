"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface, and a job of
``(spark, source_dir)`` that applies it to the whole of its table.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
