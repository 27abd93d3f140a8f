"""Text preparation for language-model training: extraction, filtering, deduplication and packing.

Every operator takes and returns DataFrames; :mod:`airside.llm.jobs` applies them to a directory of
tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
