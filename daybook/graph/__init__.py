"""Analytics on the payment graph, where accounts are nodes and postings are edges."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
