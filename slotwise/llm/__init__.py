"""Operators that prepare a text corpus for training language models.

Inputs are DataFrames of *documents*: rows with an integer ``doc_id`` and a ``text``, both nullable.
Null text is treated as empty. Operators that add columns overwrite existing columns of the same
name and leave all others unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
