"""Event sinks: directories of JSON Lines files or numbered batches, and message brokers."""

import sys

from pyspark import cloudpickle

# This package's functions run inside tasks. Pickle them by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
