"""Preparing text corpora for the training of language models."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their code, so the package need
# not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
