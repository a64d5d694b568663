"""Dataset profiling on Spark.

Reads CSV files and tables, recognises missing values, infers column types and
reports each table's shape, duplicate rows, missing values, numeric and
categorical columns and estimated in-memory size. Every operator is a plain
function over DataFrames built from Spark's own expressions, so the work is
partitioned and shuffled by Spark and is not limited to one machine's memory.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Python tasks (the upload tokenizer, the table writer) receive this package's
# functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
