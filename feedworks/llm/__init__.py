"""Jobs that prepare text for training language models: scoring, deduplication, decontamination, mixing.

Functions of this package that run in Python workers travel with their task, so
executors need the listed Python libraries but no installation of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
