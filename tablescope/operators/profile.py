"""The full profile of a table in one row.

Text columns are labelled, counted and sized by the inference aggregate,
whose short per-column result also fixes the type each converts to. A
second pass groups by every column in its typed equality form, to get each distinct row and its
multiplicity ``n``; one global aggregate then sums rows, repeats and, for
typed columns, missing cells and bytes. Only that grouping shuffles rows,
and partial aggregation collapses repeats before it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.equality import equality_form
from tablescope.functions.naming import col
from tablescope.functions.sizing import (
    BOOL_BYTES,
    BOOL_OBJECT_BYTES,
    MISSING_OBJECT_BYTES,
    NUMERIC_BYTES,
    kilobytes,
    text_cell_bytes,
    text_form,
)
from tablescope.operators.evidence import NUMERIC_LABELS, collect_facts, column_specs, static_kind, typed_label
from tablescope.operators.grouped import canonical_text

PROFILE_COLUMNS = (
    "rows",
    "columns",
    "duplicates",
    "memory_usage_kb",
    "numeric",
    "categorical",
    "missing_values",
    "data_types",
)


def string_array(values: list[str]) -> Column:
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def profile(df: DataFrame, text_columns: Iterable[str] | str | None = None) -> DataFrame:
    """One row: rows, columns, duplicates, memory_usage_kb, numeric, categorical,
    missing_values (counts above 0) and data_types (every column), with lists
    and maps in column order."""
    specs = column_specs(df, text_columns)
    text = [s for s in specs if s.text]
    typed = [s for s in specs if not s.text]
    facts = {r["position"]: r for r in collect_facts(df, text)} if text else {}

    keys, fixed_bytes, bool_parts = [], [], {}
    if text:  # one array of typed text, so that the generated code has one size for any number of columns
        labels = string_array([facts[s.position]["dtype"] for s in text])
        types = string_array([facts[s.position]["spark_type"] for s in text])
        cells = F.array(*[col(s.name) for s in text])
        keys.append(F.transform(cells, lambda v, i: canonical_text(v, labels[i], types[i])).alias("__t"))
    for s in typed:
        value = col(s.name)
        if isinstance(s.dtype, T.NumericType):
            fixed_bytes.append(F.lit(NUMERIC_BYTES))
        elif isinstance(s.dtype, T.BooleanType):
            bool_parts[s.position] = F.when(value.isNull(), MISSING_OBJECT_BYTES).otherwise(BOOL_OBJECT_BYTES)
        else:
            text_value = text_form(value, s.dtype)
            fixed_bytes.append(F.when(value.isNull(), MISSING_OBJECT_BYTES).otherwise(text_cell_bytes(text_value)))
        keys.append(equality_form(value, s.dtype).alias(f"__k{s.position}"))

    row_bytes = sum((b.cast("long") for b in fixed_bytes), F.lit(0).cast("long"))
    names = (["__t"] if text else []) + [f"__k{s.position}" for s in typed]
    distinct_rows = (
        df.select(*keys, row_bytes.alias("__b"), *[b.alias(f"__o{i}") for i, b in bool_parts.items()])
        .groupBy(*names)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("__b").alias("b"),
            *[F.sum(f"__o{i}").alias(f"o{i}") for i in bool_parts],
        )
    )
    zero = F.lit(0).cast("long")
    totals = distinct_rows.agg(
        F.coalesce(F.sum("n"), zero).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("n") - 1), zero).cast("long").alias("duplicates"),
        F.coalesce(F.sum("b"), zero).cast("long").alias("b"),
        *[F.coalesce(F.sum(f"o{i}"), zero).cast("long").alias(f"o{i}") for i in bool_parts],
        *[
            F.coalesce(F.sum(F.when(F.col(f"__k{s.position}").isNull(), F.col("n"))), zero)
            .cast("long")
            .alias(f"m{s.position}")
            for s in typed
        ],
    )

    rows = F.col("rows")
    total_bytes = F.col("b") + F.lit(sum(facts[s.position]["bytes"] for s in text)).cast("long")
    for i in bool_parts:
        total_bytes = total_bytes + F.when(F.col(f"m{i}") > 0, F.col(f"o{i}")).otherwise(rows * BOOL_BYTES)
    missing_cols, label_cols, kinds = [], [], []
    for s in specs:
        if s.text:
            f = facts[s.position]
            missing_cols.append(F.lit(f["missing"]).cast("long"))
            label_cols.append(F.lit(f["dtype"]))
            kinds.append("numeric" if f["dtype"] in NUMERIC_LABELS else "categorical")
        else:
            m = F.col(f"m{s.position}")
            missing_cols.append(m)
            label_cols.append(typed_label(F.struct(rows.alias("rows"), (rows - m).alias("present")), s))
            kinds.append(static_kind(s))

    name_array = string_array([s.name for s in specs])
    return totals.select(
        rows.alias("rows"),
        F.lit(len(specs)).cast("long").alias("columns"),
        F.col("duplicates"),
        kilobytes(total_bytes).alias("memory_usage_kb"),
        string_array([s.name for s, k in zip(specs, kinds) if k == "numeric"]).alias("numeric"),
        string_array([s.name for s, k in zip(specs, kinds) if k != "numeric"]).alias("categorical"),
        F.map_filter(F.map_from_arrays(name_array, F.array(*missing_cols)), lambda k, v: v > 0).alias(
            "missing_values"
        ),
        F.map_from_arrays(name_array, F.array(*label_cols)).alias("data_types"),
    )
