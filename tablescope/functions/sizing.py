"""A fixed model of how many bytes a cell takes once a table is loaded into a
pandas DataFrame on 64-bit CPython.

Numeric cells take 8 bytes and booleans 1. Every other cell is a pointer to a
Python object: 8 bytes plus the object's own size. The model is deterministic,
so the same table gives the same estimate on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pointer plus object size, by the widest character of a text cell:
# ASCII, up to U+00FF, up to U+FFFF, and beyond.
ASCII_TEXT_BASE = 49
LATIN1_TEXT_BASE = 65
UCS2_TEXT_BASE = 66
UCS4_TEXT_BASE = 68
# Pointer plus a None object, and pointer plus a bool object.
MISSING_OBJECT_BYTES = 32
BOOL_OBJECT_BYTES = 36
# Numeric and bool cells stored in flat arrays.
NUMERIC_BYTES = 8
BOOL_BYTES = 1
# The row index, counted once per table.
INDEX_BYTES = 132

_LATIN1_ONLY = r"^[\x00-\xff]*\z"
_BEYOND_BMP = r"[\x{10000}-\x{10ffff}]"


def text_cell_bytes(text: Column) -> Column:
    """Bytes of a non-null text cell held as a Python str; null for null."""
    n = F.length(text).cast("long")
    return (
        F.when(F.octet_length(text) == n, n + ASCII_TEXT_BASE)
        .when(text.rlike(_LATIN1_ONLY), n + LATIN1_TEXT_BASE)
        .when(~text.rlike(_BEYOND_BMP), n * 2 + UCS2_TEXT_BASE)
        .otherwise(n * 4 + UCS4_TEXT_BASE)
    )


def text_form(value: Column, dtype: T.DataType) -> Column:
    """The text a non-string cell is sized as.

    Timestamps render as 'YYYY-MM-DD HH:MM:SS' plus the fraction without
    trailing zeros, dates as 'YYYY-MM-DD', arrays as '[a, b]', structs as
    '{a, b}', nulls inside as 'null'. Spark's string cast produces exactly
    these forms; the length of a timestamp's text does not depend on the
    session time zone.
    """
    if isinstance(dtype, T.StringType):
        return value
    return value.cast("string")


def kilobytes(total_bytes: Column) -> Column:
    """(bytes + index) / 1024 rounded to 2 places, halves to even.

    Computed in integer arithmetic so that exact halves are recognised.
    """
    hundredths = (total_bytes.cast("long") + F.lit(INDEX_BYTES)) * 100
    quotient = F.floor(hundredths / 1024).cast("long")
    remainder = hundredths - quotient * 1024
    rounded = (
        F.when(remainder * 2 > 1024, quotient + 1)
        .when((remainder * 2 == 1024) & (quotient % 2 == 1), quotient + 1)
        .otherwise(quotient)
    )
    return (rounded / F.lit(100.0)).cast("double")
