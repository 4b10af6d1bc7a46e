"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a ``text`` column. Unless documented otherwise,
they return every input row with result columns added, replacing any input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
