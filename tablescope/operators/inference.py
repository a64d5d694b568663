"""Type inference over all values of a column, and conversion to the inferred types."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.missing import null_if_missing_token
from tablescope.functions.naming import col
from tablescope.operators.evidence import UINT64_METADATA, ColumnSpec, collect_types, column_specs, facts_table


def infer_types(df: DataFrame, text_columns: Iterable[str] | str | None = "all") -> DataFrame:
    """(position, column_name, dtype, kind, spark_type): one row per column.

    Text columns are labelled from every non-missing cell (no sampling: one
    late value can change a type); typed columns by their Spark type and nulls.
    One aggregate, partially combined on each partition, no row shuffle.
    """
    specs = column_specs(df, text_columns)
    return facts_table(df, specs).select("position", "column_name", "dtype", "kind", "spark_type")


# The Spark type each target type name stands for.
SPARK_TYPES = {
    "BIGINT": T.LongType(),
    "DECIMAL(20,0)": T.DecimalType(20, 0),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "STRING": T.StringType(),
}


def typed_column(text: Column, spark_type: str) -> Column:
    """A text column converted to ``spark_type``; missing tokens become null.

    Integers and numbers ignore surrounding whitespace and a '+' sign, inf and
    infinity keep their sign, true/false are read in any case, and strings
    keep their text unchanged.
    """
    value = null_if_missing_token(text)
    if spark_type == "BIGINT":
        return value.try_cast("bigint")
    if spark_type == "DECIMAL(20,0)":
        return value.try_cast("decimal(20,0)")
    if spark_type == "DOUBLE":
        return value.try_cast("double")
    if spark_type == "BOOLEAN":
        return F.lower(value) == F.lit("true")
    return value


def typed_select(specs: list[ColumnSpec], types: list[tuple[str, str]]) -> list[Column]:
    """Select list that types every text column and keeps typed ones as they are."""
    out = []
    for spec, (label, stype) in zip(specs, types):
        if not spec.text:
            out.append(col(spec.name))
            continue
        c = typed_column(col(spec.name), stype)
        if label == "uint64":
            out.append(c.alias(spec.name, metadata=UINT64_METADATA))
        else:
            out.append(c.alias(spec.name))
    return out


def apply_types(df: DataFrame, text_columns: Iterable[str] | str | None = "all") -> DataFrame:
    """The table with each text column converted to its inferred type.

    Inference runs first as its own aggregate; its one small result row fixes
    the output schema. Rows keep their number and order, and a non-missing
    cell never becomes null.
    """
    specs = column_specs(df, text_columns)
    return df.select(*typed_select(specs, collect_types(df, specs)))

