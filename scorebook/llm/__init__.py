"""Text corpus preparation for language model training: filtering, deduplication, mixing, encoding and sharding.

Conversation and embedding operators document their own input schemas. All others take a DataFrame with an integer
``doc_id`` and a ``text`` column; mixing also reads ``source``, and phrase mining reads ``lang``. Common conventions:

- Null text is treated as an empty string. Text is never truncated.
- Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Reports treat rows with the same ``doc_id`` as duplicates, and each operator documents how it counts them.
  Functions that filter or repeat rows evaluate each row's own text, so an ID collision never drops a document.
- Other columns are ignored, regardless of name. Functions that filter or repeat rows pass them through unchanged.
- An empty input DataFrame produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
