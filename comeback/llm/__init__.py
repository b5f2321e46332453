"""Operators that turn a crawl into training data for language models.

Shared conventions:

- A document is a row with a ``doc_id`` and a ``text``. Null text is treated as an empty string.
- Rows with the same ``doc_id`` are one document. Rows with a null id cannot be distinguished, so
  operators that compare documents with each other skip them.
- Other columns pass through, unless an output column with the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize the array helpers with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
