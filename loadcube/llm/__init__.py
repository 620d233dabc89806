"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame of documents with `doc_id` and `text` and follow these rules:

- A null text is treated as empty, and texts are never truncated.
- A null `doc_id` is a valid id and sorts last.
- Duplicate rows are preserved, and each gets a result. Empty input produces empty output.
- Other columns are ignored regardless of name; filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
