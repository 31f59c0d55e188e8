"""Corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Operators take DataFrames of documents with `doc_id` and `text` columns. Unless a docstring says otherwise:

- null text is treated as empty, and long texts are never truncated;
- every input row gets its own result, including duplicates and rows with a null ID, and empty input gives empty output;
- other columns are never read, whatever their names. An operator that adds columns to its input
  overwrites existing columns with the same names and passes the rest through unchanged.

Task code is pickled by value, so executors need its dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
