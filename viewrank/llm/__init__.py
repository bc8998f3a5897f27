"""Text preprocessing for language model training: filtering, deduplication, scoring, packing and storage.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and share these rules:

- ``doc_id`` is the document key. Rows with a null key are dropped, and rows that share a key are deduplicated,
  keeping the maximum ``text``.
- Null text is treated as an empty string. Texts are processed whole, so task memory scales with the longest
  text.
- Other columns are ignored regardless of their names. Empty input produces empty output.
- Ties are broken by the lowest ``doc_id``, and results are independent of input partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
