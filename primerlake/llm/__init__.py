"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with `doc_id` and `text`. Unless documented otherwise:

- null text is treated as an empty string, and each text is always processed in full;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- each input row gets its own result, so duplicate rows produce duplicate results;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
