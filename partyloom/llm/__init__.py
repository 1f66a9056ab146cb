"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text``. They read no other columns,
so additional columns may have any name. ``queries`` applies each operator to a directory of stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
