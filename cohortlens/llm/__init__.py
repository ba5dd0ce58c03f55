"""Operators for preparing text corpora: filtering, deduplication, tokenising, packing and search.

Each module holds one operator with a general DataFrame interface;
``queries`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
