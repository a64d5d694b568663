"""Profiling CSV files by path: one outcome per file, as the upload endpoint
returns it.

All files go through one job, each read in parts by many tasks, so neither
their number nor the size of one of them is limited by a task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.plans.export import FILE_COLUMN, export_rows
from tablescope.plans.uploads import outcomes
from tablescope.session import new_output_path
from tablescope.sources.csv_files import list_files, parse_csv, unique_names, write_csv_folder
from tablescope.sources.uploads import EMPTY, INVALID_UTF8, OK, TOO_MANY_FIELDS, UNCLOSED_QUOTE


def file_records(spark: SparkSession, path: str | list[str], glob: str) -> DataFrame:
    """The records of the files under ``path`` in the form of upload records, with
    the path as ``file_id``: row 0 has a file's status and column names."""
    listed = list_files(spark, path, glob).withColumnRenamed("filename", "file_id")
    records = parse_csv(spark, path, glob).withColumnRenamed("filename", "file_id")
    headers = records.where("row_no = 0").select("file_id", unique_names("fields").alias("names"))
    data = records.join(headers.select("file_id", F.size("names").alias("width")), "file_id")
    facts = data.groupBy("file_id").agg(
        F.every("valid").alias("valid"),
        F.some("open").alias("open"),
        F.first("width").alias("width"),
        F.count_if(F.size("fields") > F.col("width")).cast("int").alias("found"),
    )
    status = (
        F.when(F.col("width").isNull(), EMPTY)
        .when(~F.col("valid"), INVALID_UTF8)
        .when(F.col("open"), UNCLOSED_QUOTE)
        .when(F.col("found") > 0, TOO_MANY_FIELDS)
        .otherwise(OK)
    )
    heads = listed.join(facts, "file_id", "left").join(headers, "file_id", "left").select(
        "file_id",
        F.lit(0).cast("long").alias("row_no"),
        status.alias("status"),
        "found",
        F.col("names").alias("fields"),
        F.url_decode(F.replace("file_id", F.lit("+"), F.lit("%2B"))).alias("filename"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("long").alias("size_bytes"),
    )
    good = heads.where(F.col("status") == OK).select("file_id", "status", F.size("fields").alias("width"))
    # Short records are padded with nulls to the width of the header.
    padding = F.array_repeat(F.lit(None).cast("string"), F.col("width") - F.size("fields"))
    rows = records.where("row_no > 0").join(good, "file_id").select(
        "file_id", "row_no", "status", F.size("fields").alias("found"), F.concat("fields", padding).alias("fields")
    )
    return heads.unionByName(rows, allowMissingColumns=True)


def profile_files(spark: SparkSession, path: str | list[str], glob: str = "*.csv") -> DataFrame:
    """(success, filename, profile, error): one row per file under ``path``.

    ``profile`` is a struct of dataset {rows, columns, duplicates,
    memory_usage_kb}, columns {numeric, categorical}, missing_values and
    data_types; it is null on failure, and error is null on success. A file
    that fails to parse gives a failure row and does not raise.
    """
    records = new_output_path(spark, "file_records")
    file_records(spark, path, glob).write.parquet(records)
    out = outcomes(spark.read.parquet(records))
    dataset = F.struct("rows", "columns", "duplicates", "memory_usage_kb").alias("dataset")
    kinds = F.struct("numeric", "categorical").alias("columns")
    body = F.struct(dataset, kinds, "missing_values", "data_types")
    return out.select(
        "success", "filename", F.when(F.col("success"), body).alias("profile"), "error"
    )


def profile_to_json(profiles: DataFrame) -> DataFrame:
    """(filename, json): each outcome of ``profile_files`` as a JSON document,
    {success, filename, profile} or {success, error}, keys in that order."""
    good = F.to_json(F.struct("success", "filename", "profile"), {"ignoreNullFields": "false"})
    bad = F.to_json(F.struct("success", "error"), {"ignoreNullFields": "false"})
    return profiles.select("filename", F.when(F.col("success"), good).otherwise(bad).alias("json"))


def profile_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the export as CSV files (one folder per export file) and profiles
    every written file by path."""
    path = new_output_path(spark, "export_files")
    write_csv_folder(export_rows(spark, folder), path, FILE_COLUMN)
    return profile_files(spark, path)
