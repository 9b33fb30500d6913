"""Text preprocessing for LLM training: filtering, deduplication, redaction, formatting and tokenization.

Each module implements one DataFrame operator; ``queries`` applies them to the tables in a data directory.
Text offsets are zero-based code point indices, and spans are end-exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
