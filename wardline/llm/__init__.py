"""Corpus preparation for language models: search, deduplication, filtering, mixing and tokenization.

Nothing else in the library imports this subpackage. Its task code is pickled by value and shipped
with each job, so executors need the third-party packages but not wardline itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
