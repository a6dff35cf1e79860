"""Prepare a text corpus for training language models: filter, deduplicate, mix, shard and pack.

Operators read only their documented columns (``doc_id``, ``text`` and so on), so extra columns
cannot cause name collisions. Operators that filter a corpus return the input columns unchanged.
Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
See ``README.md`` in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
