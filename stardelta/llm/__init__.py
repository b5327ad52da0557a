"""Text corpus preparation for language-model training: crawl ingestion, filtering, deduplication and tokenisation.

All operators follow the same conventions: each input row is a separate document, even if its id is null or
duplicated; null text is treated as empty; and other columns are ignored or passed through, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
