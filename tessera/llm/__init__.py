"""Operators for preparing text corpora as language-model training data.

Nothing else in the library imports this package.  Every operator takes and
returns DataFrames, leaves columns it does not know alone, and reads a
missing text as an empty one.
"""

import sys

from pyspark import cloudpickle

# Python workers receive these functions with the job, so executors need no
# installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
