"""Estimated in-memory size of a table under the fixed per-cell model."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.sizing import kilobytes
from tablescope.operators.evidence import column_specs, facts_table


def column_memory(df: DataFrame, text_columns: Iterable[str] | str | None = None) -> DataFrame:
    """(position, column_name, bytes) per column.

    Text columns are sized by their inferred label: 8 bytes per numeric cell,
    1 per bool, and a Python object per cell otherwise. Everything follows
    from one aggregate of additive counts.
    """
    specs = column_specs(df, text_columns)
    return facts_table(df, specs).select("position", "column_name", "bytes")


def table_memory_kb(df: DataFrame, text_columns: Iterable[str] | str | None = None) -> DataFrame:
    """(memory_usage_kb): all columns plus the row index, in KiB to 2 places, halves to even."""
    specs = column_specs(df, text_columns)
    total = F.coalesce(F.sum("bytes"), F.lit(0).cast("long"))
    return facts_table(df, specs).agg(kilobytes(total).alias("memory_usage_kb"))
