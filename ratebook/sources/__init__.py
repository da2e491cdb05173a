"""Readers and writers: input tables, CSV feeds, JSON documents, chunk trees and the warehouse."""

import sys

from pyspark import cloudpickle

# All Python code that runs on executors is in this package. Pickle it by value
# so the library does not need to be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
