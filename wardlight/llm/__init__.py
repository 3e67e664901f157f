"""Operators that turn raw text into training data for language models.

All operators take a DataFrame with `doc_id` (bigint) and `text`, and handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Input text is never truncated.
- Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
- A `doc_id` identifies one text. Rows with a null id are processed, but excluded from id-based matching and training.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
