"""Shape, column kinds and type labels of a table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.naming import col
from tablescope.operators.evidence import column_specs, facts_table, static_kind


def table_shape(df: DataFrame) -> DataFrame:
    """(rows, columns): row count with repeats included, and column count."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"), F.lit(len(df.columns)).cast("long").alias("columns"))


def _typed_kinds(df: DataFrame) -> list[tuple[str, str]]:
    specs = column_specs(df, None)
    return [(s.name, static_kind(s)) for s in specs]


def select_numeric(df: DataFrame) -> DataFrame:
    """The numeric columns (integer, float and decimal types), in order. Booleans are left out."""
    return df.select(*[col(n) for n, k in _typed_kinds(df) if k == "numeric"])


def select_categorical(df: DataFrame) -> DataFrame:
    """Every column that ``select_numeric`` leaves out, in order."""
    return df.select(*[col(n) for n, k in _typed_kinds(df) if k != "numeric"])


def column_types(df: DataFrame, text_columns: Iterable[str] | str | None = None) -> DataFrame:
    """(position, column_name, dtype, kind) of each column.

    For a typed table the label depends on the data only through nulls: an
    integer column with a null is float64 and a boolean column with a null is
    object. The null counts come from one partial aggregate.
    """
    specs = column_specs(df, text_columns)
    return facts_table(df, specs).select("position", "column_name", "dtype", "kind")
