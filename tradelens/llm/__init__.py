"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer `doc_id` and a `text` column. Operators named `with_...` add columns to every
row, replacing input columns of the same name; the others return a new table and ignore extra input columns.
Empty input produces an empty result. Texts are always read in full.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
