"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns; some also need
``lang`` and ``source``. Unless documented otherwise, null text is treated as empty, empty input
produces empty output, and an output column replaces an input column of the same name. A word is a
maximal run of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
