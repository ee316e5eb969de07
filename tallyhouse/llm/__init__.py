"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. All operators follow these conventions:

* They read only the columns listed in their docstrings, so other input columns never cause name collisions.
* Null text is treated as empty, and an empty table produces an empty result.
* Operators keyed by id drop rows with a null id and deduplicate on id, keeping the row with the
  lexicographically greatest text. Row-wise operators return a result for every row.
* Task memory scales with the longest text, never with the size of the table or of a duplicate cluster.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
