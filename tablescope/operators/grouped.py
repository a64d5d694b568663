"""Profiles of many tables at once, each held as records of text fields.

A record is one row ``(key..., fields)`` where ``fields`` is an array of text
cells, padded with nulls to its table's width; a header is one row
``(key..., names)`` per table. Every table is labelled, typed, sized and
profiled on its own rows only, so a column can be int64 in one table and
float64 in another.

Cells are exploded into ``(key, position, value)`` and reduced to per-column
evidence by a partial aggregate; the resulting column facts (one short array
per table) are checkpointed, since both the comparison of records and the
profile read them. The labels are joined back to each table's records to
compare them by typed value;
adaptive execution broadcasts the labels when small and splits the
partition of a hot table when not. Nothing collects a table's rows into one
task or onto the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.missing import null_if_missing_token
from tablescope.functions.sizing import kilobytes
from tablescope.operators.evidence import (
    TEXT_COLUMN_SPEC,
    column_bytes,
    empty_evidence,
    kind,
    missing,
    sum_evidence,
    text_evidence,
    text_label,
    text_spark_type,
)
from tablescope.session import materialize

#: Up to so many columns of all tables together, their labels are broadcast (about 16 bytes each).
BROADCAST_COLUMNS = 2_000_000


def canonical_text(value: Column, label: Column, spark_type: Column) -> Column:
    """A text cell as the text of its typed value, so that equal typed values
    compare equal: '19.99' and '19.990' in a float64 column, '7' and '+007' in
    an int64 column, 'True' and 'TRUE' in a boolean one. Missing is null.

    Plain text, the commonest case, is tested first; adding 0.0 folds -0.0
    into 0.0 with a single conversion of the cell.
    """
    v = null_if_missing_token(value)
    return (
        F.when(spark_type == "STRING", v)
        .when(label == "int64", v.try_cast("bigint").cast("string"))
        .when(label == "float64", (v.try_cast("double") + F.lit(0.0)).cast("string"))
        .when(label == "uint64", v.try_cast("decimal(20,0)").cast("string"))
        .otherwise(F.lower(v))
    )


def cell_evidence(records: DataFrame, key: list[str]) -> DataFrame:
    """(key..., position, e): the evidence struct of every column of every table."""
    cells = records.select(*key, F.posexplode("fields").alias("position", "value"))
    return cells.groupBy(*key, "position").agg(text_evidence(F.col("value")).alias("e"))


def column_table(headers: DataFrame, evidence: DataFrame, key: list[str]) -> DataFrame:
    """(key..., position, column_name, dtype, kind, spark_type, missing, bytes) per
    table column; a column with no cells is object with nothing missing."""
    cols = headers.select(*key, F.posexplode("names").alias("position", "column_name"))
    joined = cols.join(evidence.hint("merge"), on=[*key, "position"], how="left")
    e = F.coalesce(F.col("e"), empty_evidence())
    lab = text_label(e)
    return joined.select(
        *key,
        F.col("position").cast("int").alias("position"),
        "column_name",
        lab.alias("dtype"),
        kind(lab).alias("kind"),
        text_spark_type(e).alias("spark_type"),
        missing(e).alias("missing"),
        column_bytes(e, TEXT_COLUMN_SPEC).alias("bytes"),
    )


def summarize_columns(columns: DataFrame, key: list[str]) -> DataFrame:
    """(key..., cols): each table's column facts as one array in position order.

    The array has one short entry per column, so it is bounded by the width
    of the table, not by its rows.
    """
    entry = F.struct("position", "column_name", "dtype", "kind", "spark_type", "missing", "bytes")
    return columns.groupBy(*key).agg(F.array_sort(F.collect_list(entry)).alias("cols"))


def repeats(records: DataFrame, summary: DataFrame, key: list[str]) -> DataFrame:
    """(key..., rows, duplicates): records of each table equal after typing to an
    earlier record of the same table.

    ``summary`` is read twice, so it should be saved. Its labels go to the records where
    these are, unless there are too many labels to broadcast.
    """
    form = lambda x: F.when(x["spark_type"] == "STRING", "STRING").otherwise(x["dtype"])
    labels = summary.select(*key, F.transform("cols", form).alias("__forms"))
    columns = summary.agg(F.sum(F.size("cols"))).first()[0] or 0
    keyed = records.join(labels.hint("broadcast" if columns <= BROADCAST_COLUMNS else "merge"), on=key, how="inner")
    canon = F.transform("fields", lambda v, i: canonical_text(v, F.col("__forms")[i], F.col("__forms")[i]))
    distinct = keyed.select(*key, canon.alias("__canon")).groupBy(*key, "__canon").agg(F.count(F.lit(1)).alias("n"))
    return distinct.groupBy(*key).agg(
        F.sum("n").cast("long").alias("rows"), F.sum(F.col("n") - 1).cast("long").alias("duplicates")
    )


def profile_columns(summary_cols: Column) -> list[Column]:
    """Profile fields computed from a table's column-facts array."""
    cols = summary_cols

    def names_of(arr: Column) -> Column:
        return F.transform(arr, lambda x: x["column_name"])

    total = F.aggregate(cols, F.lit(0).cast("long"), lambda acc, x: acc + x["bytes"])
    return [
        F.size(cols).cast("long").alias("columns"),
        kilobytes(total).alias("memory_usage_kb"),
        names_of(F.filter(cols, lambda x: x["kind"] == "numeric")).alias("numeric"),
        names_of(F.filter(cols, lambda x: x["kind"] != "numeric")).alias("categorical"),
        F.map_from_entries(
            F.transform(F.filter(cols, lambda x: x["missing"] > 0), lambda x: F.struct(x["column_name"], x["missing"]))
        ).alias("missing_values"),
        F.map_from_entries(F.transform(cols, lambda x: F.struct(x["column_name"], x["dtype"]))).alias("data_types"),
    ]


def record_profiles(records: DataFrame, headers: DataFrame, key: list[str]) -> DataFrame:
    """One profile row per table: key..., rows, columns, duplicates,
    memory_usage_kb, numeric, categorical, missing_values, data_types."""
    summary = materialize(summarize_columns(column_table(headers, cell_evidence(records, key), key), key))
    counted = repeats(records, summary, key)
    out = summary.join(counted.hint("merge"), on=key, how="left")
    fields = profile_columns(F.col("cols"))
    return out.select(
        *key,
        F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows"),
        fields[0],
        F.coalesce(F.col("duplicates"), F.lit(0).cast("long")).alias("duplicates"),
        *fields[1:],
    )


def table_records(df: DataFrame, key: list[str], columns: list[Column]) -> DataFrame:
    """Records of text fields from a wide table, one table per key value."""
    return df.select(*key, F.array(*[c.cast("string") for c in columns]).alias("fields"))


def conflicting_labels(records: DataFrame, key: str) -> DataFrame:
    """(position, labels, files, table_label) for columns whose tables disagree.

    Per-table labels come from per-table evidence; the whole-table label from
    the same evidence summed, since every count in it is additive. The
    evidence (one row per table and column) is checkpointed so that it is
    computed once for both.
    """
    ev = materialize(cell_evidence(records, [key]))
    per_table = ev.select(key, "position", text_label(F.col("e")).alias("label"))
    whole = ev.groupBy("position").agg(sum_evidence(F.col("e")).alias("e")).select(
        "position", text_label(F.col("e")).alias("table_label")
    )
    spread = per_table.groupBy("position").agg(
        F.array_sort(F.collect_set("label")).alias("labels"), F.count_distinct(key).cast("long").alias("files")
    )
    return spread.filter(F.size("labels") >= 2).join(whole, on="position", how="inner")
