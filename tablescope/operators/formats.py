"""Text formats: cells that are written alike have the same one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.missing import null_if_missing_token
from tablescope.functions.naming import col
from tablescope.session import materialize

#: A rarer format is suspect where another has at least half of the cells.
RARE, USUAL = 0.05, 0.5


def text_format(text: Column) -> Column:
    """The text with each run of capitals as A, of other letters as a and of digits as 9:
    '2024-01-05' has the format '9-9-9', 'Ann Lee' 'Aa Aa'."""
    capitals = F.regexp_replace(text, r"\p{Lu}+", "A")
    return F.regexp_replace(F.regexp_replace(capitals, r"[\p{L}&&[^\p{Lu}]]+", "a"), "[0-9]+", "9")


def text_formats(df: DataFrame) -> DataFrame:
    """(position, column_name, format, cells, share, suspect): the formats in each column of a
    text table, with their part of its cells that are not missing.

    Formats are counted where the cells are read, so a frequent one is one row of
    each partition when it is shuffled.
    """
    cells = df.select(F.posexplode(F.array(*[null_if_missing_token(col(c)) for c in df.columns])).alias("position", "text"))
    written = cells.where("text IS NOT NULL").select("position", text_format(F.col("text")).alias("format"))
    counts = materialize(written.groupBy("position", "format").agg(F.count("*").alias("cells")))
    columns = counts.groupBy("position").agg(F.sum("cells").alias("present"), F.max("cells").alias("most"))  # a row for each column
    share = F.col("cells") / F.col("present")
    suspect = (share < RARE) & (F.col("most") / F.col("present") >= USUAL)
    names = F.array(*[F.lit(c) for c in df.columns])
    joined = counts.join(F.broadcast(columns), "position")
    return joined.select("position", names[F.col("position")].alias("column_name"), "format", "cells", share.alias("share"), suspect.alias("suspect"))
