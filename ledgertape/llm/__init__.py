"""Prepare text for training language models: extract, score, deduplicate, decontaminate, mix and shard it.

Operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
null text is treated as empty, other columns are ignored regardless of name, every input row produces one output row
(including duplicates and rows with null ids), and empty input gives empty output. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
