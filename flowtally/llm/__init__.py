"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames of documents or vectors;
``queries`` applies them to a folder of tables. Functions that run inside tasks
are shipped to the executors by value, so workers need only NumPy, pyarrow and
the tokenizer libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
