"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. All its operators follow these conventions:

- Extra columns are passed through. An output column overwrites an input column of the same name;
  temporary columns get unique names to avoid collisions.
- Duplicate rows are kept and processed identically, except by deduplication operators.
- Empty input yields an empty DataFrame with the usual output schema.
- Intermediate results are written to `spark.checkpoint.dir` to tolerate executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
