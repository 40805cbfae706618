"""Prepare LLM training data from web pages and documents. The rest of the library does not depend on this package."""

import sys

from pyspark import cloudpickle

from wardlake.sources import file_tasks

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(file_tasks)
