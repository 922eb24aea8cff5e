"""Text corpus preprocessing for language model training.

Documents are DataFrames with `doc_id` and `text` columns. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- `doc_id` may be null or duplicated; each row is treated as a separate document.
- Reports return one row per document with only the report columns, and filters preserve the input
  schema, so extra input columns may have any name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
