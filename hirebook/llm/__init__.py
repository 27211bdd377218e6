"""Preparing text for language-model training: mixing, de-duplication, tokens, archives, search.

Functions that run in Python on executors travel with the job, so the package needs to be
installed only where the session starts.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
