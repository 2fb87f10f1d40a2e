"""Operators that turn raw text and web pages into training data for language models.

Nothing else in the library imports this package. Its operators share three conventions:

* Documents have an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
* Operators that add columns overwrite input columns of the same name and preserve all others.
* Intermediate results are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialise this package by value with each task, so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
