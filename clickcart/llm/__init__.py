"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function of DataFrames; ``queries`` binds
them to a folder of tables. Functions that run in Python workers travel with
their code, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
