"""What the values of each column look like: how many differ, which is the most
frequent, and the range, quartiles, mean and spread of numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.equality import equality_form
from tablescope.functions.naming import col
from tablescope.operators.ranks import quantiles
from tablescope.session import new_output_path

STATISTICS_COLUMNS = (
    "position",
    "column_name",
    "present",
    "distinct_values",
    "top_value",
    "top_count",
    "infinite",
    "min",
    "q25",
    "median",
    "q75",
    "max",
    "mean",
    "stddev",
)


def value_text(value: Column, dtype: T.DataType) -> Column:
    """A cell as text that is the same for equal values and null for missing ones."""
    return equality_form(value, dtype).cast("string")


def value_counts(df: DataFrame) -> DataFrame:
    """(position, value, n): how often each value occurs in each column.

    Missing cells are left out. Values are held as ``value_text``. Cells are
    counted where they are read, so a frequent value is one row of each partition
    when it is shuffled.
    """
    cells = F.array(*[value_text(col(f.name), f.dataType) for f in df.schema.fields])
    rows = df.select(F.posexplode(cells).alias("position", "value")).where(F.col("value").isNotNull())
    return rows.groupBy("position", "value").agg(F.count("*").alias("n"))


def column_statistics(df: DataFrame) -> DataFrame:
    """One row for each column of a typed table, in the columns of ``STATISTICS_COLUMNS``.

    ``present`` counts the cells that are not missing, ``distinct_values`` the
    different ones among them; ``top_value`` is the most frequent one, the first in
    code-point order if several are, and null in numeric columns. Numeric columns
    have ``infinite``, the number of infinite cells, and the last seven over their
    finite cells; these are null without any, as in all other columns. ``stddev``
    divides by n - 1.
    """
    spark = df.sparkSession
    path = new_output_path(spark, "value_counts")
    value_counts(df).write.parquet(path)
    counts = spark.read.parquet(path)
    numeric = [i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.NumericType)]
    first = F.min(F.struct((-F.col("n")).alias("less"), "value"))
    general = counts.groupBy("position").agg(F.sum("n").alias("present"), F.count("*").alias("distinct_values"), first.alias("top"))

    numbers = counts.where(F.col("position").isin(numeric)).select("position", F.col("value").cast("double").alias("value"), "n")
    endless = F.abs("value") == float("inf")
    infinite = numbers.where(endless).groupBy("position").agg(F.sum("n").alias("infinite"))
    # Whole numbers beyond 2**53 can become the same double.
    finite = numbers.where(~endless).groupBy("position", "value").agg(F.sum("n").alias("n"))
    size = F.sum("n")
    # One row for each column: small enough for every task.
    means = finite.groupBy("position").agg(size.alias("size"), F.sum(F.col("value") * F.col("n")).alias("total"), F.min("value").alias("min"), F.max("value").alias("max"))
    means = means.withColumn("mean", F.greatest("min", F.least("max", F.col("total") / F.col("size"))))
    apart = F.col("value") - F.col("mean")
    squares = finite.join(F.broadcast(means.select("position", "mean")), "position").groupBy("position").agg(F.sum(apart * apart * F.col("n")).alias("squares"))
    quartiles = quantiles(finite, ["position"], [0.25, 0.5, 0.75])

    names = [(i, f.name, i in numeric) for i, f in enumerate(df.schema.fields)]
    found = spark.createDataFrame(names, "position int, column_name string, is_number boolean")
    for part in (general, infinite, means, squares, quartiles):
        found = found.join(part, "position", "left")
    zero = F.lit(0).cast("bigint")
    return found.select(
        "position",
        "column_name",
        F.coalesce("present", zero).alias("present"),
        F.coalesce("distinct_values", zero).alias("distinct_values"),
        F.when(~F.col("is_number"), F.col("top.value")).alias("top_value"),
        F.coalesce(-F.col("top.less"), zero).alias("top_count"),
        F.when(F.col("is_number"), F.coalesce("infinite", zero)).alias("infinite"),
        "min",
        *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("q25", "median", "q75"))],
        "max",
        "mean",
        F.when(F.col("size") > 1, F.sqrt(F.col("squares") / (F.col("size") - 1))).alias("stddev"),
    )
