"""Cheap estimates: distinct rows by HyperLogLog sketches and missing shares by sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.missing import is_missing_typed
from tablescope.functions.naming import col
from tablescope.operators.duplicates import equality_keys
from tablescope.operators.evidence import column_specs

# log2 of the HyperLogLog sketch size. 2^16 buckets give a relative standard
# error of about 1.04 / 256 = 0.4%, so the promised 0.02 bound is about five
# standard errors. The sketch is one binary buffer that merges across
# partitions and micro-batches.
SKETCH_LG_K = 16


def approx_distinct(column: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Aggregate expression: estimated number of distinct non-null values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")

SAMPLE_FRACTION = 0.01
SAMPLE_BELOW_ROWS = 1_000_000


def approx_duplicate_count(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """(rows, distinct_estimate, duplicates_estimate) in one pass with no row shuffle.

    Each typed row, in its equality form, is hashed to 64 bits as (is-null
    flag, value) pairs, so rows differing only in where their nulls sit do
    not hash alike; the hashes feed one HyperLogLog sketch.
    """
    keys = equality_keys(df)
    pairs = []
    for k in keys:
        pairs.extend([k.isNull(), k])
    distinct = approx_distinct(F.xxhash64(*pairs), lg_k)
    out = df.agg(F.count(F.lit(1)).cast("long").alias("rows"), distinct.alias("distinct_estimate"))
    return out.select("rows", "distinct_estimate", (F.col("rows") - F.col("distinct_estimate")).alias("duplicates_estimate"))


def approx_missing_share(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, below_rows: int = SAMPLE_BELOW_ROWS, seed: int = 17
) -> DataFrame:
    """(position, column_name, sampled_rows, missing_share) from a Bernoulli row sample.

    Tables under ``below_rows`` rows are read whole, which makes the shares
    exact. The row count is one cheap action (Parquet answers it from
    footers). With 1% of a million rows or more, a share's standard error is
    at most 0.005, so a 0.01 error bound holds per column with high
    probability.
    """
    total = df.count()
    sample = df if total < below_rows else df.sample(withReplacement=False, fraction=fraction, seed=seed)
    specs = column_specs(df, None)
    agg = sample.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        *[F.count_if(is_missing_typed(col(s.name), s.dtype)).alias(f"m{s.position}") for s in specs],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(s.position).alias("position"),
                F.lit(s.name).alias("column_name"),
                F.col("n").alias("sampled_rows"),
                F.when(F.col("n") > 0, F.col(f"m{s.position}") / F.col("n")).cast("double").alias("missing_share"),
            )
            for s in specs
        ]
    )
    return agg.select(F.inline(rows))
