"""Numbers that a model can learn from, made from the cells of any typed table.

Nothing here is fitted: a cell's features depend on the cell alone. So missing and
infinite cells and text never seen before have features too, no row can leak into
the preparation of another, and a model's parts can be told apart by column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.naming import quoted

#: Texts of a column are told apart by so many hash values.
TEXT_BUCKETS = 64
#: Larger sizes of a number, as logarithms, count as this one.
MOST_SIZE = 50.0
FEATURES = "__features"


@dataclass(frozen=True)
class Input:
    """A column that a model reads, and the prepared columns with its features."""

    name: str
    number: bool
    prepared: tuple[str, ...]

    @property
    def size(self) -> int:
        """How many entries of the feature vector are the column's."""
        return len(self.prepared) if self.number else TEXT_BUCKETS


def inputs(df: DataFrame, leave_out: set[str]) -> list[Input]:
    """An input for each column of ``df`` but those to ``leave_out``."""
    found = []
    for i, f in enumerate(df.schema.fields):
        if f.name not in leave_out:
            number = isinstance(f.dataType, T.NumericType)
            found.append(Input(f.name, number, tuple(f"__{i}_{part}" for part in (("size", "missing", "endless") if number else ("bucket",)))))
    return found


def _expressions(column: Input) -> list[str]:
    """SQL for the prepared columns of an input. A number counts by the logarithm of its size, with its sign."""
    name = quoted(column.name)
    if not column.number:
        return [f"CAST(pmod(xxhash64(CAST({name} AS STRING)), {TEXT_BUCKETS}) AS DOUBLE)"]
    x = f"CAST({name} AS DOUBLE)"
    endless = f"coalesce(abs({x}) = double('Infinity'), false)"
    missing = f"({x} IS NULL OR isnan({x}))"
    return [
        f"CASE WHEN {endless} OR {missing} THEN 0D ELSE signum({x}) * least(ln(1 + abs({x})), {MOST_SIZE}D) END",
        f"CAST({missing} AS DOUBLE)",
        f"CASE WHEN {endless} THEN signum({x}) ELSE 0D END",
    ]


def preparation(df: DataFrame, columns: list[Input]) -> PipelineModel:
    """Adds the feature vector of ``columns`` to tables with the schema of ``df``."""
    parts = [f"{sql} AS {quoted(name)}" for c in columns for name, sql in zip(c.prepared, _expressions(c))]
    stages = [SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")]
    texts = [c.prepared[0] for c in columns if not c.number]
    if texts:
        # The number of buckets is fixed, so the encoder learns it from one made row and not from data.
        widest = df.sparkSession.range(1).select(*[F.lit(TEXT_BUCKETS - 1.0).alias(t) for t in texts])
        encoder = OneHotEncoder(inputCols=texts, outputCols=[f"{t}_vector" for t in texts], dropLast=False)
        stages.append(encoder.fit(widest))
    vectors = [p for c in columns for p in (c.prepared if c.number else (f"{c.prepared[0]}_vector",))]
    return PipelineModel([*stages, VectorAssembler(inputCols=vectors, outputCol=FEATURES)])
