"""Text preprocessing for LLM training: deduplication, filtering, scoring, redaction and data mixing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``; ``queries`` applies each to a directory of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
