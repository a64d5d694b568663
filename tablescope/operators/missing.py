"""Missing values: normalising tokens, masks and counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.missing import is_missing_text, is_missing_typed, null_if_missing_token
from tablescope.functions.naming import col
from tablescope.operators.evidence import column_specs, per_column_aggregate


def normalize_missing(df: DataFrame, text_columns: Iterable[str] | str | None = "all") -> DataFrame:
    """The same rows and columns with every missing token in a text column as null.

    Matching is exact and case-sensitive: 'na', 'Null' and ' NA' stay as they
    are. One projection; applying it twice gives the same rows.
    """
    specs = column_specs(df, text_columns)
    return df.select(
        *[(null_if_missing_token(col(s.name)) if s.text else col(s.name)).alias(s.name) for s in specs]
    )


def missing_mask(df: DataFrame, text_columns: Iterable[str] | str | None = None) -> DataFrame:
    """Every row, with each column replaced by a never-null BOOLEAN: is the cell missing.

    Text columns count nulls and missing tokens; typed columns count nulls and
    NaN in float columns. Infinity is not missing.
    """
    specs = column_specs(df, text_columns)
    return df.select(
        *[
            (is_missing_text(col(s.name)) if s.text else is_missing_typed(col(s.name), s.dtype)).alias(s.name)
            for s in specs
        ]
    )


def _missing_rows(df: DataFrame, specs, group_by: list[str] | None) -> DataFrame:
    counts = per_column_aggregate(
        df,
        specs,
        lambda c: F.count_if(is_missing_text(c)),
        lambda c, s: F.count_if(is_missing_typed(c, s.dtype)),
        F.lit(0).cast("long"),
        group_by,
    )
    names = F.array(*[F.lit(n) for n in df.columns])
    return counts.select(
        *(group_by or []),
        F.col("position").cast("int").alias("position"),
        F.element_at(names, F.col("position") + 1).alias("column_name"),
        F.col("value").cast("long").alias("missing"),
    )


def missing_counts(df: DataFrame, text_columns: Iterable[str] | str | None = None) -> DataFrame:
    """(position, column_name, missing): missing cells per column, 0 included.

    One aggregate, partially combined on every partition: no row shuffle.
    """
    return _missing_rows(df, column_specs(df, text_columns), None)


def columns_with_missing(df: DataFrame, text_columns: Iterable[str] | str | None = None) -> DataFrame:
    """The rows of ``missing_counts`` whose count is above zero."""
    return missing_counts(df, text_columns).filter(F.col("missing") > 0)


def missing_counts_by(
    df: DataFrame, group_by: list[str], text_columns: Iterable[str] | str | None = None
) -> DataFrame:
    """(group..., position, column_name, missing) for every group and every other column.

    A keyed aggregate with map-side partial counts: a hot group costs one
    partial row per partition, not a skewed task. Positions are those of the
    whole table.
    """
    specs = [s for s in column_specs(df, text_columns) if s.name not in group_by]
    return _missing_rows(df, specs, group_by)
