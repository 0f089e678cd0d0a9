"""Operators that prepare training text for language models, and their jobs.

Python workers receive the code of this package along with each job, so it
needs no installation on the executors."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
