"""Whitened embeddings: uncorrelated components of equal spread.

The centred vectors are the rows of a distributed matrix in blocks. The matrix
times its own transpose gives the covariance, whose size depends on the number
of dimensions alone, so its eigenvectors are taken on the driver. One more
product with them projects every row.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.text_jobs import saved

#: Rows in a block.
BLOCK_ROWS = 1024


def whole_numbers(embedding: Column, scale: int = 1024, shift: int = 100_000) -> Column:
    """The entries in steps of 1 / ``scale``, ``shift`` added: sums of whole
    numbers do not depend on their order."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * scale).cast("bigint") + shift)


def finite_vectors(embedding: Column) -> Column:
    """True for a vector that is there and has only finite entries."""
    odd = F.exists(embedding, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return embedding.isNotNull() & ~F.coalesce(odd, F.lit(True))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The whitened form of each vector.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers, as many in
    every row; no array or entry is null. One row for each of its rows, repeats
    included: vec_id; ``n``, the number of rows; ``deviation``, the squared
    distance of n times the vector from the sum of all, null if it is beyond 64
    bits; ``whitened``, the vector's first ``components`` components (all, if there
    are fewer dimensions), which fall in variance and have a covariance of one with
    themselves and zero with each other; ``explained``, each component's share of
    the variance before; and ``identity_error``, by how much the covariance of
    the whitened vectors misses that. A component along which the vectors do not
    differ is 0 throughout. Without rows the result is empty.
    """
    spark = vectors.sparkSession
    at = F.monotonically_increasing_id()
    low = F.lit((1 << 33) - 1)
    # Written, so that a row keeps its number whenever it is read again.
    rows = saved(vectors.select("vec_id", "vector", F.shiftright(at, 33).alias("part"), at.bitwiseAND(low).alias("place")), "whole-vectors")
    n, parts, most, fewest, width = rows.agg(F.count("*"), F.max("part"), F.max("place"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if fewest != width:
        raise ValueError(f"vectors have {fewest} to {width} entries")
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"
    if not n or not width:
        return spark.createDataFrame([], schema)
    entries = rows.select(F.posexplode("vector").alias("i", "x"))
    sums = [r.s for r in entries.groupBy("i").agg(F.sum("x").alias("s")).orderBy("i").collect()]
    # Each written part starts a block of its own, so numbers need no global order; the gaps are rows of zeros.
    stride = -(-(most + 1) // BLOCK_ROWS) * BLOCK_ROWS
    numbered = rows.withColumn("index", F.col("part") * stride + F.col("place"))

    mean = F.array(*[F.lit(s / n) for s in sums])
    centred = numbered.select("index", array_to_vector(F.zip_with("vector", mean, lambda x, m: x - m)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), (parts + 1) * stride, width).toBlockMatrix(BLOCK_ROWS, width)
    covariance = _square(matrix) / n
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    total = float(np.trace(covariance))
    spread = variances > 1e-12 * total
    scaled = np.where(spread, directions / np.sqrt(np.where(spread, variances, 1)), 0)

    count = scaled.shape[1]
    local = Matrices.dense(width, count, scaled.ravel(order="F").tolist())
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), width, count))
    lines = projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    whitened = saved(spark.createDataFrame(lines, "index bigint, whitened array<double>"), "whitened")

    sides = [(i, j) for i in range(count) for j in range(i + 1)]
    found = numbered.select("index").join(whitened, "index").agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in sides]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, sides))
    # n * x - sum, squared and added up; null instead of an overflow.
    apart = F.zip_with("vector", F.array(*[F.lit(s).cast("bigint") for s in sums]), lambda x, s: x * n - s)
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    shares = F.array(*[F.lit(float(v / total) if total else 0.0) for v in variances])
    named = numbered.select("index", "vec_id", deviation.alias("deviation"))
    return named.join(whitened, "index").select("vec_id", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error"))


def _square(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times itself. All blocks go into one block of the
    result, so the product is first split over many tasks, which the Python
    method has no argument for."""
    parts = max(1, matrix.blocks.getNumPartitions())
    wrapper, other = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper._java_model
    product = BlockMatrix(wrapper.call("multiply", other, parts), matrix.colsPerBlock, matrix.colsPerBlock)
    return product.toLocalMatrix().toArray()
