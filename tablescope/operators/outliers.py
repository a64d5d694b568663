"""Numbers far outside the usual range of their own group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.naming import col
from tablescope.operators.ranks import quantiles

#: The usual range goes so many times the distance of the quartiles beyond them.
REACH = 1.5
#: Closer values may differ from the limit by rounding only.
TOLERANCE = 1e-6


def find_outliers(df: DataFrame, key: str, group: str, columns: list[str]) -> DataFrame:
    """(key, group, column_name, value, lower, upper): the values of ``columns`` that are infinite
    or outside ``lower`` to ``upper``, the usual range of the column's finite values in the row's ``group``.

    Nulls and NaN are never outliers. Without finite values both limits are null.
    Rows of a group without a name (null) are a group like others.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("double").alias("value")) for c in columns])
    cells = df.select(col(key).alias(key), col(group).alias(group), F.inline(values)).where("value IS NOT NULL AND NOT isnan(value)")
    endless = F.abs("value") == float("inf")
    counts = cells.where(~endless).groupBy(group, "column_name", (F.col("value") + 0.0).alias("value")).agg(F.count("*").alias("n"))
    q = F.col("quantiles")
    reach = (q[1] - q[0]) * REACH
    limits = quantiles(counts, [group, "column_name"], [0.25, 0.75]).select(F.col(group).alias("__group"), F.col("column_name").alias("__column"), (q[0] - reach).alias("lower"), (q[1] + reach).alias("upper"))
    joined = cells.join(limits, F.col(group).eqNullSafe(F.col("__group")) & (F.col("column_name") == F.col("__column")), "left")
    outside = (F.col("value") < F.col("lower") - TOLERANCE) | (F.col("value") > F.col("upper") + TOLERANCE)
    return joined.where(endless | outside).select(key, group, "column_name", "value", "lower", "upper")
