"""What counts as a missing cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The whole-cell, case-sensitive strings that a CSV reader with pandas-style
# defaults reads as missing, in sorted order.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_missing_token(text: Column) -> Column:
    """The cell unchanged, or null when it is null or a missing token."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def is_missing_text(text: Column) -> Column:
    """True when a text cell is null or a missing token. Never null."""
    return F.coalesce(text.isin(*MISSING_TOKENS), F.lit(True))


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_missing_typed(value: Column, dtype: T.DataType) -> Column:
    """True when a typed cell is null, or NaN in a float column. Never null.

    Infinity, 0.0, empty arrays and structs with null fields are not missing.
    """
    if is_float_type(dtype):
        return value.isNull() | F.isnan(value)
    return value.isNull()
