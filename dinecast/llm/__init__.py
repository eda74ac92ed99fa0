"""Text corpus preprocessing for language model training: filtering, deduplication, packing and sharding.

All operators take a DataFrame with a long `doc_id` column and a string `text` column. Unless documented
otherwise, they provide these guarantees:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, even if its ID is null or duplicated. Rows with the same ID and text
  get the same result. Empty input produces an empty DataFrame with the usual output schema.
- Other columns pass through unchanged, including nulls. Output columns overwrite input columns of the same name.
- Results are independent of row order and partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only its third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
