"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and the names of its input columns. It reads no other columns, so extra
columns never cause name conflicts. When an operator adds columns to its input, any existing column
with the same name is overwritten.

Cross-row operators require an integer id: they drop rows with a null id and deduplicate by id
(see ``tables.deduplicate_by_id``). All other operators process each row independently.

Intermediate tables are written under ``spark.checkpoint.dir``, so results survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
