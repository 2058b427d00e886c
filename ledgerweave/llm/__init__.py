"""Prepare text corpora for LLM training: scoring, filtering, deduplication and tokenization.

All operators handle edge cases the same way, unless their docstring says otherwise:

- Ids are integers, and may be null or duplicated.
- Null text is treated as an empty string. Text is never truncated.
- Each input row produces one output row, so duplicate rows are preserved and get identical results.
- Empty input produces an empty result with the usual schema.
- Other columns pass through, nulls included. Result columns overwrite columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
