"""Corpus preprocessing for language model training. The rest of the library does not depend on it.

Operators take a DataFrame with a bigint `doc_id` and a string `text`. Those named `with_...`
preserve all rows and columns and add their output columns, overwriting any with the same names.
The others read only the columns they specify.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
