"""Corpus preprocessing for language model training: scanning, filtering, deduplication, packing and sharding.

Operators take `docs`, a DataFrame with a long `doc_id` and a string `text`. Unless documented otherwise, null text is
treated as empty, duplicate rows and IDs each get their own result, empty input produces empty output, and output
columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
