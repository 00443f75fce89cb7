"""Cleaning, deduplicating, tokenizing and packing a text corpus for language-model training.

Operators take a DataFrame with `doc_id` and `text` columns. Extra columns may have any name:
operators that filter or rewrite documents pass them through, and the others ignore them.
"""

from pyspark import cloudpickle

import earshot

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(earshot)
