"""Operators that turn a web crawl into a corpus for training language models.

Each operator reads only the columns listed in its docstring, so other columns cannot collide with its internal ones.
Intermediate results that are read more than once are materialized to shared storage, where they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
