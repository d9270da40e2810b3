"""Operators that turn raw documents, pages and conversations into language-model training data.

Executors receive the functions of this package by value, so that it need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
