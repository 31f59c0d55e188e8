"""DataFrame transformations that implement the steps of a study."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
