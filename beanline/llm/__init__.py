"""Operators that prepare text corpora, chat logs, web pages and embeddings for model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside the jobs, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
