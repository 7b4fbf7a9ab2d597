"""Text preprocessing for language-model training: filtering, deduplication, PII and tokenisation.

Operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, text is never truncated, and every input row
produces one output row, including duplicate rows and rows with a null id. Empty input produces an
empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
