"""Value forms under which equal rows compare equal.

Duplicate rows are found by grouping on every column. Spark already treats
0.0 and -0.0 as one grouping key, but it keeps NaN and null apart, while a
profile counts both as the same missing value. ``equality_form`` maps NaN to
null and -0.0 to 0.0, inside arrays and structs too, so that grouping, joins
and streaming state all see one form per value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _needs_form(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return True
    if isinstance(dtype, T.ArrayType):
        return _needs_form(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_needs_form(f.dataType) for f in dtype.fields)
    return False


def equality_form(value: Column, dtype: T.DataType) -> Column:
    """``value`` with NaN as null and -0.0 as 0.0, recursively."""
    if not _needs_form(dtype):
        return value
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        zero = F.lit(0.0).cast(dtype)
        return F.when(F.isnan(value), F.lit(None).cast(dtype)).when(value == zero, zero).otherwise(value)
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda x: equality_form(x, dtype.elementType))
    fields = [equality_form(value.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
    return F.when(value.isNotNull(), F.struct(*fields))
