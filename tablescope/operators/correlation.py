"""How closely pairs of columns move together, each pair over the rows that have both.

With many columns there are far more pairs than columns, and every pair has its own
rows. All that a coefficient needs are sums over those rows, and sums of different
rows add up. So each task takes the sums of all pairs at once, as products of
matrices, and only these are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.naming import col
from tablescope.functions.patterns import NUMBER_PATTERN
from tablescope.session import new_output_path

#: Rows whose matrices are multiplied at once.
BLOCK_ROWS = 4096
#: A smaller coefficient is what rounding leaves of zero.
SMALLEST = 1e-12


def finite_number(value: Column) -> Column:
    """The finite number that a text cell holds, or null."""
    number = F.when(value.rlike(NUMBER_PATTERN), value.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


class PairSums:
    """Sums over the rows in which both columns of a pair have a number. Entry
    [a, b] of a matrix is about column a in the rows that have a and b."""

    def __init__(self, width: int):
        self.n, self.total, self.square, self.product = (np.zeros((width, width)) for _ in range(4))
        self.low, self.high = np.full((width, width), np.inf), np.full((width, width), -np.inf)

    def add(self, rows: np.ndarray) -> None:
        """Takes in ``rows``, whose gaps are NaN."""
        there = ~np.isnan(rows)
        x, held = np.where(there, rows, 0), there.astype(float)
        self.n += held.T @ held
        self.total += x.T @ held
        self.square += (x * x).T @ held
        self.product += x.T @ x
        low, high = np.where(there, rows, np.inf), np.where(there, rows, -np.inf)
        for b in range(rows.shape[1]):
            own = there[:, b]
            self.low[:, b] = np.minimum(self.low[:, b], low[own].min(0, initial=np.inf))
            self.high[:, b] = np.maximum(self.high[:, b], high[own].max(0, initial=-np.inf))

    def pairs(self) -> pa.RecordBatch:
        """A row for each pair a < b that occurs."""
        a, b = np.nonzero(np.triu(self.n, 1))
        columns = {"a": a.astype(np.int32), "b": b.astype(np.int32), "n": self.n[a, b].astype(np.int64), "product": self.product[a, b]}
        for side, i, j in (("a", a, b), ("b", b, a)):
            columns |= {f"{name}_{side}": getattr(self, name)[i, j] for name in ("total", "square", "low", "high")}
        return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})


_PAIRS = "a int, b int, n bigint, product double, " + ", ".join(f"{name}_{side} double" for side in "ab" for name in ("total", "square", "low", "high"))


def correlate_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_a, column_b, n, correlation): Pearson's coefficient of each pair of text
    ``columns``, in their order, over the ``n`` rows where both hold a finite number.

    Pairs with fewer than two such rows have no row. The coefficient is null if
    one of the two has a single value there, and 0 if it is smaller than rounding errors.
    """
    spark = df.sparkSession
    path = new_output_path(spark, "numbers")
    df.select(F.transform(F.array(*[col(c) for c in columns]), finite_number).alias("x")).write.parquet(path)
    numbers = spark.read.parquet(path)
    cells = numbers.select(F.posexplode("x").alias("i", "x"))
    known = {r.i: r for r in cells.groupBy("i").agg(F.avg("x").alias("mean"), F.min("x").alias("low"), F.max("x").alias("high")).collect()}
    # A coefficient is the same for shifted and scaled columns, whose sums keep more digits.
    shift, scale = np.zeros(len(columns)), np.ones(len(columns))
    for i, r in known.items():
        if r.mean is not None and np.isfinite(r.mean):
            shift[i] = r.mean
            scale[i] = max(r.high - r.mean, r.mean - r.low) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = PairSums(len(shift))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(shift))
            for start in range(0, len(rows), BLOCK_ROWS):
                sums.add((rows[start : start + BLOCK_ROWS] - shift) / scale)
        yield sums.pairs()

    sums = {c: F.sum(c).alias(c) for c in ("n", "product", "total_a", "total_b", "square_a", "square_b")}
    ends = [f(c).alias(c) for f, c in ((F.min, "low_a"), (F.min, "low_b"), (F.max, "high_a"), (F.max, "high_b"))]
    found = numbers.mapInArrow(run, _PAIRS).groupBy("a", "b").agg(*sums.values(), *ends).where("n > 1")
    spread = lambda s: F.col(f"square_{s}") - F.col(f"total_{s}") * F.col(f"total_{s}") / F.col("n")
    together = F.col("product") - F.col("total_a") * F.col("total_b") / F.col("n")
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together / F.sqrt(spread("a")) / F.sqrt(spread("b"))))
    differ = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b")) & (spread("a") > 0) & (spread("b") > 0)
    names = F.array(*[F.lit(c) for c in columns])
    return found.select(
        names[F.col("a")].alias("column_a"),
        names[F.col("b")].alias("column_b"),
        "n",
        F.when(differ, F.when(F.abs(r) < SMALLEST, 0.0).otherwise(r)).alias("correlation"),
    )
