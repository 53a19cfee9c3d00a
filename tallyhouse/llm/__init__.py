"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and reads only the columns listed in its docstring. A companion job
with the signature ``(spark, data_dir)`` applies it to a full input table. Nothing else in the
library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
