"""Uploads written as typed tables: each on its own, or all of one filename together.

Every upload becomes one Parquet file of its table, whatever the table's other
uploads look like, so a filename with many uploads is written by many tasks.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators.evidence import EVIDENCE_FIELDS, empty_evidence, sum_evidence, text_label, text_spark_type
from tablescope.operators.grouped import canonical_text, cell_evidence
from tablescope.plans.uploads import good_headers, good_records, header_rows, upload_records
from tablescope.session import materialize, new_output_path
from tablescope.sources.stores import store_at

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DECIMAL(20,0)": pa.decimal128(20, 0),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
}

INDEX_SCHEMA = "folder string, file_id bigint, position int, column_name string, spark_type string, rows bigint, non_null bigint"


def table_folder(filename: Column) -> Column:
    """A folder name for a filename: readable, safe in any store, and different for
    names that differ at all."""
    readable = F.regexp_replace(F.substring(filename, 1, 60), "[^A-Za-z0-9.]+", "_")
    return F.concat(readable, F.lit("-"), F.substring(F.sha2(filename, 256), 1, 16))


def column_evidence(records: DataFrame) -> DataFrame:
    """(file_id, position, column_name, e): what the cells of every parsed upload's
    columns show of their type; columns without cells have empty evidence."""
    columns = good_headers(records).select("file_id", F.posexplode("names").alias("position", "column_name"))
    found = columns.join(cell_evidence(good_records(records), ["file_id"]), ["file_id", "position"], "left")
    return found.withColumn("e", F.coalesce("e", empty_evidence()))


def write_table_parts(records: DataFrame, tables: DataFrame, path: str) -> DataFrame:
    """Writes each parsed upload as one Parquet file and returns what was written,
    one row for each upload and column of its own, in the columns of ``INDEX_SCHEMA``.

    ``tables`` has a row for each upload: file_id, ``folder`` (of its table, under
    ``path``), ``own`` (its columns in order) and ``columns`` (those of the table), both
    arrays of (column_name, dtype, spark_type). Columns that an upload lacks are null in
    its file. Spark converts the cells; a task then lays out one upload's columns.
    A file appears under its name once it is whole, so a repeated task changes nothing.
    """
    typed = good_records(records).join(tables.select("file_id", "own"), "file_id")
    cells = F.transform("fields", lambda v, i: canonical_text(v, F.col("own")[i]["dtype"], F.col("own")[i]["spark_type"]))
    data = typed.select("file_id", "row_no", cells.alias("cells"))

    def write(rows: pa.Table, head: pa.Table) -> pa.Table:
        table = head.to_pylist()[0]
        own, cells = [c["column_name"] for c in table["own"]], rows.sort_by("row_no")["cells"].combine_chunks()
        flat, height = cells.flatten(), len(rows)
        taken = {name: flat.take(pa.array(range(i, height * len(own), len(own)), pa.int64())) for i, name in enumerate(own)}
        names = [c["column_name"] for c in table["columns"]]
        kinds = [ARROW_TYPES[c["spark_type"]] for c in table["columns"]]
        columns = {n: pc.cast(taken[n], k) if n in taken else pa.nulls(height, k) for n, k in zip(names, kinds)}
        _write_once(pa.table(list(columns.values()), names), f"{path}/{table['folder']}", f"part-{table['file_id']}")
        types = {c["column_name"]: c["spark_type"] for c in table["columns"]}
        n = len(own)
        return pa.table(
            {
                "folder": pa.array([table["folder"]] * n, pa.string()),
                "file_id": pa.array([table["file_id"]] * n, pa.int64()),
                "position": pa.array(range(n), pa.int32()),
                "column_name": pa.array(own, pa.string()),
                "spark_type": pa.array([types[c] for c in own], pa.string()),
                "rows": pa.array([height] * n, pa.int64()),
                "non_null": pa.array([height - columns[c].null_count for c in own], pa.int64()),
            }
        )

    written = data.groupBy("file_id").cogroup(tables.groupBy("file_id")).applyInArrow(write, INDEX_SCHEMA)
    written.write.parquet(f"{path}/_index")
    return records.sparkSession.read.parquet(f"{path}/_index")


def _write_once(table: pa.Table, folder: str, name: str) -> None:
    """Writes a table beside its place and moves it there, unless an earlier attempt has."""
    store, folder = store_at(folder)
    store.create_dir(folder, recursive=True)
    target, draft = f"{folder}/{name}.parquet", f"{folder}/_{name}-{TaskContext.get().taskAttemptId()}"
    with store.open_output_stream(draft) as out:
        pq.write_table(table, out)
    if store.get_file_info(target).type == fs.FileType.NotFound:
        store.move(draft, target)
    else:
        store.delete_file(draft)


def _in_order(first: str) -> Column:
    """Aggregate: the group's columns as (column_name, dtype, spark_type), by ``first`` and name."""
    column = F.struct("column_name", "dtype", "spark_type").alias("c")
    return F.transform(F.array_sort(F.collect_list(F.struct(first, "column_name", column))), lambda x: x["c"])


def ingest_tables(records: DataFrame, path: str) -> DataFrame:
    """Writes every parsed upload as its own typed table under ``<path>/file_id=<id>/`` and
    returns (file_id, position, column_name, spark_type, non_null) per written column."""
    e = F.col("e")
    facts = column_evidence(records).select("file_id", "position", "column_name", text_label(e).alias("dtype"), text_spark_type(e).alias("spark_type"))
    tables = facts.groupBy("file_id").agg(_in_order("position").alias("own"))
    tables = materialize(tables.select("file_id", F.concat(F.lit("file_id="), "file_id").alias("folder"), "own", F.col("own").alias("columns")))
    return write_table_parts(records, tables, path).select("file_id", "position", "column_name", "spark_type", "non_null")


def merge_tables(records: DataFrame, path: str) -> DataFrame:
    """Writes all parsed uploads of each filename as one typed table, even when their
    columns differ, and returns what the tables hold.

    Columns are matched by their exact names. Each is labelled from all its cells in
    the merged table, where the rows of an upload without the column count as missing.
    (Spark reads a table whose column names differ only in case with
    ``spark.sql.caseSensitive``.)
    Uploads without a filename are left out. Result: filename, ``folder`` (the table's,
    under ``path``), column_name, spark_type, ``uploads`` (how many have the column), ``rows`` (of
    the table) and ``non_null``. Evidence adds up, so cells are read once, and the
    cells of a frequent filename are never gathered.
    """
    files = header_rows(records).where("filename <> ''").select("file_id", "filename")
    found = materialize(column_evidence(records).join(files, "file_id"))
    heights = found.where("position = 0").groupBy("filename").agg(F.sum("e.rows").alias("height"))
    summed = found.groupBy("filename", "column_name").agg(F.min("position").alias("place"), sum_evidence(F.col("e")).alias("e"))
    e = F.struct(*[(F.col("height") if f == "rows" else F.col(f"e.{f}")).alias(f) for f in EVIDENCE_FIELDS])
    typed = summed.join(heights, "filename").withColumn("e", e)
    types = materialize(typed.select("filename", "column_name", "place", "height", text_label(F.col("e")).alias("dtype"), text_spark_type(F.col("e")).alias("spark_type")))

    columns = types.groupBy("filename").agg(_in_order("place").alias("columns"))
    own = found.select("file_id", "filename", "position", "column_name").join(types, ["filename", "column_name"])
    own = own.groupBy("file_id", "filename").agg(_in_order("position").alias("own"))
    folders = columns.select("filename", "columns", table_folder(F.col("filename")).alias("folder"))
    written = write_table_parts(records, own.join(folders, "filename").select("file_id", "folder", "own", "columns"), path)
    held = written.groupBy("folder", "column_name").agg(F.count("*").alias("uploads"), F.sum("non_null").alias("non_null"))
    named_types = types.join(folders.select("filename", "folder"), "filename")
    return named_types.join(held, ["folder", "column_name"]).select("filename", "folder", "column_name", "spark_type", "uploads", F.col("height").alias("rows"), "non_null")


# ---------------------------------------------------------------------------
# Jobs, each a function of (spark, folder).


def ingest_uploads_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One typed table per parsed upload; failing uploads are skipped."""
    return ingest_tables(upload_records(spark, folder), new_output_path(spark, "upload_tables"))


def merge_uploads_by_filename(spark: SparkSession, folder: str) -> DataFrame:
    """One typed table per filename, with the rows of all its parsed uploads."""
    return merge_tables(upload_records(spark, folder), new_output_path(spark, "merged_uploads")).drop("folder")
