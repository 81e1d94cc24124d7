"""Preparing training text at corpus scale: selection, cleaning, duplicates, mixing, search and token files.

Every module takes DataFrames and returns DataFrames. Spark partitions and
shuffles the work; where a task needs numpy it receives Arrow batches and
works through them in slices of bounded size.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to executors with their code, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
