"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and returns a DataFrame; :mod:`gaugeline.llm.jobs` applies them to a
data directory. All operators handle edge cases the same way:

* Null text is treated as empty, and text is never truncated.
* Invalid UTF-8 bytes are treated as the Unicode replacement character.
* Rows with a null id cannot be referenced in a result and are dropped.
* Rows are deduplicated by id; if they differ, the one whose text sorts last is kept.
* Extra columns are ignored, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
