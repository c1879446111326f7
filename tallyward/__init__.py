"""Spark jobs for public statistics on housing insecurity, schools and broadband."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks.
# The package then only needs to be importable where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
