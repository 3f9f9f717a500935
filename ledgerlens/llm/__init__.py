"""LLM training data preparation for text, conversations and embeddings.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
