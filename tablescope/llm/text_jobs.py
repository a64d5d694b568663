"""Spark jobs over the texts of a table: Arrow batches in, new columns out."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.word_hashing import text_chunks
from tablescope.session import new_output_path


def add_text_columns(
    docs: DataFrame,
    make: Callable[[], Callable[[pa.Array], Iterable[pa.Array]]],
    fields: dict[str, str],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with the columns ``fields`` (name to Spark type) computed from
    each row's whole ``text`` column, without a shuffle.

    ``make`` is called once in each task and returns a function from a slice
    of texts (nulls as empty texts) to one Arrow array for each field. The
    slices hold a few MB, so a task's memory does not depend on its rows.
    ``keep`` names the columns to keep (all when None); a kept column with
    the name of a new one gives way to it, whatever its case.
    """
    new = {name.lower() for name in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    source = docs.select(F.col(f"`{text}`").cast("string").alias("_text"), *[F.col(f"`{c}`") for c in kept])
    types = [docs.schema[c].dataType.simpleString() for c in kept]
    schema = ", ".join(f"`{c}` {t}" for c, t in [*zip(kept, types), *fields.items()])
    names = [*kept, *fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for first, texts in text_chunks(batch.column(0)):
                rest = batch.slice(first, len(texts)).columns[1:]
                yield pa.RecordBatch.from_arrays([*rest, *work(texts)], names)

    return source.mapInArrow(run, schema)


def fit_in_task(rows: DataFrame, fit: Callable[[Any], Any], take: Callable[[pa.RecordBatch], Any] | None = None) -> Any:
    """What ``fit`` makes of ``rows``, computed in one task.

    ``fit`` gets a table of all rows or, with ``take``, a list of what that function made
    of each batch as it arrived, so that the rows themselves need no memory.

    Only for samples with a stated bound: all rows meet in that task. The
    result, such as a model's weights, must be small enough for the driver and
    made of built-in types and numpy arrays.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [take(b) for b in batches] if take else list(batches)
        if got:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(got if take else pa.Table.from_batches(got)))])], ["model"])

    found = rows.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(bytes(found[0].model)) if found else None


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back,
    so that later steps, and tasks repeated after a lost executor, read the
    written rows instead of computing them anew."""
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def training_part(doc_id: str = "doc_id"):
    """True for the four fifths of ids whose labels models may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0
