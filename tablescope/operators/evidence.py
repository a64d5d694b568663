"""Per-column evidence and the facts that follow from it.

Every label, missing count and size in a profile follows from a handful of
additive counts per column: rows, non-missing cells, integer-like cells and
how many of them fit 64 bits, number-like cells, boolean-like cells and the
summed size of the text. Because the counts add up, they are taken in one
aggregate with map-side partial aggregation, by group or over the whole
table, and never need the rows to be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.missing import is_missing_typed, null_if_missing_token
from tablescope.functions.naming import col
from tablescope.functions.patterns import BOOLEAN_PATTERN, INTEGER_PATTERN, NUMBER_PATTERN, UINT64_MAX
from tablescope.functions.sizing import (
    BOOL_BYTES,
    BOOL_OBJECT_BYTES,
    MISSING_OBJECT_BYTES,
    NUMERIC_BYTES,
    text_cell_bytes,
    text_form,
)

NUMERIC_LABELS = ("int64", "uint64", "float64")
UINT64_METADATA = {"dtype": "uint64"}

# Evidence fields, in struct order.
EVIDENCE_FIELDS = ("rows", "present", "integers", "int64s", "uint64s", "numbers", "booleans", "text_bytes")


@dataclass(frozen=True)
class ColumnSpec:
    """One input column: where it is, what it is called, its Spark type, and
    whether its cells are text whose type is to be inferred."""

    position: int
    name: str
    dtype: T.DataType
    text: bool
    uint64: bool = False


# The spec of any text column: facts of text columns do not depend on position or name.
TEXT_COLUMN_SPEC = ColumnSpec(0, "", T.StringType(), True)


def column_specs(df: DataFrame, text_columns: Iterable[str] | str | None = None) -> list[ColumnSpec]:
    """Specs for every column of ``df``.

    ``text_columns`` names the columns read as text ("all" for every string
    column); the others keep their Spark type.
    """
    fields = df.schema.fields
    if text_columns == "all":
        chosen = {f.name for f in fields if isinstance(f.dataType, T.StringType)}
    else:
        chosen = set(text_columns or ())
    specs = []
    for pos, f in enumerate(fields):
        is_text = f.name in chosen
        if is_text and not isinstance(f.dataType, T.StringType):
            raise ValueError(f"column {f.name!r} is {f.dataType.simpleString()}, not text")
        uint64 = (
            isinstance(f.dataType, T.DecimalType)
            and (f.dataType.precision, f.dataType.scale) == (20, 0)
            and f.metadata.get("dtype") == "uint64"
        )
        specs.append(ColumnSpec(pos, f.name, f.dataType, is_text, uint64))
    return specs


def text_evidence(text: Column) -> Column:
    """Aggregate expression: the evidence struct of a text column.

    The patterns are tried from the most to the least specific and stop at
    the first match: an integer is a number without trying the number
    pattern, and a number is never tried as a boolean.
    """
    value = null_if_missing_token(text)
    is_integer = value.rlike(INTEGER_PATTERN)
    is_number = is_integer | value.rlike(NUMBER_PATTERN)
    is_boolean = ~is_number & value.rlike(BOOLEAN_PATTERN)
    as_decimal = value.try_cast("decimal(20,0)")
    return F.struct(
        F.count(F.lit(1)).alias("rows"),
        F.count(value).alias("present"),
        F.count_if(is_integer).alias("integers"),
        F.count_if(is_integer & value.try_cast("bigint").isNotNull()).alias("int64s"),
        F.count_if(is_integer & as_decimal.between(0, F.lit(Decimal(UINT64_MAX)))).alias("uint64s"),
        F.count_if(is_number).alias("numbers"),
        F.count_if(is_boolean).alias("booleans"),
        F.coalesce(F.sum(text_cell_bytes(value)), F.lit(0).cast("long")).alias("text_bytes"),
    )


def _sizes_as_text(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.NumericType, T.BooleanType))


def typed_evidence(value: Column, dtype: T.DataType) -> Column:
    """Aggregate expression: the evidence struct of a typed column."""
    zero = F.lit(0).cast("long")
    if _sizes_as_text(dtype):
        text_bytes = F.coalesce(F.sum(text_cell_bytes(text_form(value, dtype))), zero)
    else:
        text_bytes = zero
    return F.struct(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~is_missing_typed(value, dtype)).alias("present"),
        zero.alias("integers"),
        zero.alias("int64s"),
        zero.alias("uint64s"),
        zero.alias("numbers"),
        zero.alias("booleans"),
        text_bytes.alias("text_bytes"),
    )


def sum_evidence(e: Column) -> Column:
    """Aggregate expression: evidence structs added up field by field."""
    return F.struct(*[F.sum(e[f]).cast("long").alias(f) for f in EVIDENCE_FIELDS])


def empty_evidence() -> Column:
    """Evidence of a column with no cells."""
    return F.struct(*[F.lit(0).cast("long").alias(f) for f in EVIDENCE_FIELDS])


# ---------------------------------------------------------------------------
# Facts derived from evidence. Each takes the evidence struct as a Column.


def text_label(e: Column) -> Column:
    """Type label of a text column from all its non-missing cells."""
    rows, present = e["rows"], e["present"]
    integer_label = (
        F.when(e["int64s"] == present, F.when(present == rows, "int64").otherwise("float64"))
        .when((e["uint64s"] == present) & (present == rows), "uint64")
        .otherwise("object")
    )
    return (
        F.when(rows == 0, "object")
        .when(present == 0, "float64")
        .when(e["integers"] == present, integer_label)
        .when(e["numbers"] == present, "float64")
        .when(e["booleans"] == present, F.when(present == rows, "bool").otherwise("object"))
        .otherwise("object")
    )


def _boolean_valued(e: Column) -> Column:
    """True when every non-missing cell of a text column is true/false."""
    return (e["present"] > 0) & (e["booleans"] == e["present"])


def typed_label(e: Column, spec: ColumnSpec) -> Column:
    """Type label of a typed column; depends on the data only through nulls."""
    dtype = spec.dtype
    has_missing = e["present"] < e["rows"]
    if isinstance(dtype, T.IntegralType):
        return F.when(has_missing, "float64").otherwise("int64")
    if spec.uint64:
        return F.lit("uint64")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.lit("float64")
    if isinstance(dtype, T.BooleanType):
        return F.when(has_missing, "object").otherwise("bool")
    return F.lit("object")


def label(e: Column, spec: ColumnSpec) -> Column:
    return text_label(e) if spec.text else typed_label(e, spec)


def kind(label_col: Column) -> Column:
    """'numeric' for int64, uint64 and float64; booleans and the rest are 'categorical'."""
    return F.when(label_col.isin(*NUMERIC_LABELS), "numeric").otherwise("categorical")


def static_kind(spec: ColumnSpec) -> str | None:
    """The kind of a typed column, which its type alone decides; None for text."""
    if spec.text:
        return None
    dtype = spec.dtype
    return "numeric" if isinstance(dtype, T.NumericType) else "categorical"


def text_spark_type(e: Column) -> Column:
    """The Spark type a text column converts to."""
    lab = text_label(e)
    return (
        F.when(lab == "int64", "BIGINT")
        .when(lab == "uint64", "DECIMAL(20,0)")
        .when(lab == "float64", "DOUBLE")
        .when(lab == "bool", "BOOLEAN")
        .when(_boolean_valued(e), "BOOLEAN")
        .otherwise("STRING")
    )


def spark_type(e: Column, spec: ColumnSpec) -> Column:
    if spec.text:
        return text_spark_type(e)
    return F.lit(spec.dtype.simpleString().upper())


def missing(e: Column) -> Column:
    return (e["rows"] - e["present"]).cast("long")


def column_bytes(e: Column, spec: ColumnSpec) -> Column:
    """Summed cell sizes of a column under the fixed size model."""
    rows, present = e["rows"], e["present"]
    nulls = rows - present
    as_objects = nulls * MISSING_OBJECT_BYTES + e["text_bytes"]
    as_bool_objects = nulls * MISSING_OBJECT_BYTES + present * BOOL_OBJECT_BYTES
    lab = label(e, spec)
    if spec.text:
        out = (
            F.when(lab.isin(*NUMERIC_LABELS), rows * NUMERIC_BYTES)
            .when(lab == "bool", rows * BOOL_BYTES)
            .when(_boolean_valued(e), as_bool_objects)
            .otherwise(as_objects)
        )
    elif isinstance(spec.dtype, T.NumericType):
        out = rows * NUMERIC_BYTES
    elif isinstance(spec.dtype, T.BooleanType):
        out = F.when(lab == "bool", rows * BOOL_BYTES).otherwise(as_bool_objects)
    else:
        out = as_objects
    return out.cast("long")


def per_column_aggregate(
    df: DataFrame,
    specs: list[ColumnSpec],
    text_agg,
    typed_agg,
    default: Column,
    group_by: list[str] | None = None,
) -> DataFrame:
    """(group..., position, value): one aggregate per column, as rows.

    Text columns are exploded into (position, cell) pairs and reduced by one
    aggregate keyed by position, so the plan stays the same size however
    wide the table is. Typed columns, whose expressions are cheap, are
    aggregated side by side and unpivoted. Without groups, every column gets
    a row even when the table is empty (``default`` fills in).
    """
    groups = [col(g).alias(g) for g in (group_by or [])]
    keys = list(group_by or [])
    text = [s for s in specs if s.text]
    typed = [s for s in specs if not s.text]
    parts = []
    if text:
        positions = F.array(*[F.lit(s.position) for s in text])
        cells = df.select(*groups, F.posexplode(F.array(*[col(s.name) for s in text])).alias("__i", "__cell"))
        agg = cells.groupBy(*keys, "__i").agg(text_agg(F.col("__cell")).alias("value"))
        if not group_by:
            spark = df.sparkSession
            every = spark.range(len(text)).select(F.col("id").cast("int").alias("__i"))
            agg = every.join(F.broadcast(agg), on="__i", how="left").select(
                "__i", F.coalesce(F.col("value"), default).alias("value")
            )
        parts.append(agg.select(*keys, F.element_at(positions, F.col("__i") + 1).alias("position"), "value"))
    if typed:
        aggs = [typed_agg(col(s.name), s).alias(f"__v{s.position}") for s in typed]
        wide = df.groupBy(*groups).agg(*aggs) if group_by else df.agg(*aggs)
        rows = F.array(
            *[F.struct(F.lit(s.position).alias("position"), F.col(f"__v{s.position}").alias("value")) for s in typed]
        )
        parts.append(wide.select(*keys, F.inline(rows)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def evidence_rows(df: DataFrame, specs: list[ColumnSpec], group_by: list[str] | None = None) -> DataFrame:
    """(group..., position, e): the evidence struct of every column."""
    out = per_column_aggregate(
        df, specs, text_evidence, lambda c, s: typed_evidence(c, s.dtype), empty_evidence(), group_by
    )
    return out.withColumnRenamed("value", "e")


def _spec_switch(specs: list[ColumnSpec], make) -> Column:
    """An expression that applies ``make(spec)`` to the row's own column,
    chosen by its position."""
    text = [s for s in specs if s.text]
    typed = [s for s in specs if not s.text]
    out = None
    for s in typed:
        branch = make(s)
        out = F.when(F.col("position") == s.position, branch) if out is None else out.when(
            F.col("position") == s.position, branch
        )
    if text:
        fallback = make(text[0])
        return fallback if out is None else out.otherwise(fallback)
    return out


def facts_table(df: DataFrame, specs: list[ColumnSpec], group_by: list[str] | None = None) -> DataFrame:
    """Rows of (group..., position, column_name, dtype, kind, spark_type, missing, bytes)."""
    ev = evidence_rows(df, specs, group_by)
    e = F.col("e")
    names = F.array(*[F.lit(n) for n in df.columns])
    lab = _spec_switch(specs, lambda s: label(e, s))
    return ev.select(
        *(group_by or []),
        F.col("position").cast("int").alias("position"),
        F.element_at(names, F.col("position") + 1).alias("column_name"),
        lab.alias("dtype"),
        kind(lab).alias("kind"),
        _spec_switch(specs, lambda s: spark_type(e, s)).alias("spark_type"),
        missing(e).alias("missing"),
        _spec_switch(specs, lambda s: column_bytes(e, s)).alias("bytes"),
    )


def collect_facts(df: DataFrame, specs: list[ColumnSpec]) -> list:
    """Every column's facts, in position order, computed on the cluster.

    Only one short row per column comes back to the driver: it fixes the
    schema of the typed table, which Spark needs when it plans the next step.
    """
    return sorted(facts_table(df, specs).collect(), key=lambda r: r["position"])


def collect_types(df: DataFrame, specs: list[ColumnSpec]) -> list[tuple[str, str]]:
    """(label, spark_type) of every column, in position order."""
    return [(r["dtype"], r["spark_type"]) for r in collect_facts(df, specs)]
