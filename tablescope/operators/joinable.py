"""Columns that could join two tables: how many of one's values the other has too."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.naming import col
from tablescope.session import new_output_path

SCHEMA = "table_a string, column_a string, table_b string, column_b string, distinct_a bigint, containment double"


def _family(dtype: T.DataType) -> str | None:
    """Columns of one family hold values that can be equal."""
    if isinstance(dtype, T.IntegralType):
        return "bigint"
    if isinstance(dtype, T.StringType):
        return "string"
    return "timestamp" if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)) else None


def find_joinable_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """For each ordered pair of comparable columns of different ``tables``, the number of
    distinct values of the first and the share of them that the second has; null
    if the first has none.

    Each column is reduced to its distinct values on the partitions that hold it. A
    value then meets the columns that have it, and only the sets of columns that
    share values are counted, so neither a frequent value nor a long column
    makes pairs. The figures are exact.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(t, f.name, _family(f.dataType)) for t, df in tables.items() for f in df.schema.fields]
    path = new_output_path(spark, "shared_values")
    sets: dict[tuple[int, ...], int] = {}
    for family in ("bigint", "string", "timestamp"):
        values = None
        for table, df in tables.items():
            own = [i for i, c in enumerate(columns) if c[0] == table and c[2] == family]
            if own:
                cells = F.array(*[F.struct(F.lit(i).alias("column"), col(columns[i][1]).cast(family).alias("value")) for i in own])
                part = df.select(F.inline(cells)).where("value IS NOT NULL").distinct()
                values = part if values is None else values.union(part)
        if values is not None:
            held = values.groupBy("value").agg(F.sort_array(F.collect_set("column")).alias("columns"))
            held.groupBy("columns").agg(F.count("*").alias("n")).write.parquet(f"{path}/{family}")
            sets |= {tuple(r.columns): r.n for r in spark.read.parquet(f"{path}/{family}").collect()}  # sets of columns, not values
    rows = []
    for i, a in enumerate(columns):
        own = [(s, n) for s, n in sets.items() if i in s]
        size = sum(n for _, n in own)
        for j, b in enumerate(columns):
            if a[0] != b[0] and a[2] is not None and a[2] == b[2]:
                rows.append((*a[:2], *b[:2], size, sum(n for s, n in own if j in s) / size if size else None))
    return spark.createDataFrame(rows, SCHEMA)
