"""Operators that prepare a text corpus for training language models.

A *documents* DataFrame has the columns `doc_id` and `text`. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- documents are identified by the composite key (`doc_id`, `text`), so ids may be null or repeated;
- other columns pass through unchanged, unless overwritten by an output column of the same name;
- an empty input DataFrame produces an empty output DataFrame.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
