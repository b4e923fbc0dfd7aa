"""Text preprocessing operators for language model training.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Each operator's docstring
describes how it handles nulls, empty texts, duplicate rows and extra columns. Empty input always
yields empty output. Operators that materialize intermediate tables trigger Spark jobs when called.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
