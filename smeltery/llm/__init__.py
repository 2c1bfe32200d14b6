"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, regardless of their names. Operators that filter or rewrite
  documents pass them through unchanged.

Intermediate tables are written to `spark.checkpoint.dir`, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
