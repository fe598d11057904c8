"""Preparation of text corpora for language-model training: filtering, deduplication and mixing.

The operators take and return DataFrames. Functions that run in Python workers are sent along with
the tasks, so the workers need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
