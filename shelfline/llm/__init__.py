"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Operators accept any DataFrame with a bigint ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* each row is a separate document, even if its ID is null or duplicated;
* an empty DataFrame produces an empty result with the usual schema;
* other columns are ignored, or passed through by operators that add columns. An input column with the same name
  as an added column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
