"""Profiling every table of the catalog in one run."""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators.profile import PROFILE_COLUMNS, profile
from tablescope.plans.survey import answer_columns
from tablescope.session import new_output_path
from tablescope.sources.tables import read_table

# Which columns of each catalog table are text read from CSV.
CATALOG_TEXT_COLUMNS: dict[str, Callable[[DataFrame], object]] = {
    "export_rows": lambda df: "all",
    "readings": lambda df: None,
    "wide_survey": answer_columns,
}

CATALOG_SCHEMA = (
    "table_name string, rows bigint, columns bigint, duplicates bigint, memory_usage_kb double, "
    "numeric array<string>, categorical array<string>, missing_values map<string,bigint>, "
    "data_types map<string,string>"
)


def catalog_profiles(spark: SparkSession, folder: str, tables: dict[str, Callable] | None = None) -> DataFrame:
    """One profile row per table; a table that cannot be read gives null profile
    columns. Each profile is written on its own, so bad data in one table, which
    may show only while it is read, leaves the others whole."""
    path = new_output_path(spark, "catalog_profiles")
    parts = []
    for name, text_columns in (tables or CATALOG_TEXT_COLUMNS).items():
        try:
            df = read_table(spark, folder, name)
            part = profile(df, text_columns(df)).select(F.lit(name).alias("table_name"), *PROFILE_COLUMNS)
            part.write.parquet(f"{path}/{name}")
            part = spark.read.parquet(f"{path}/{name}")
        except (PySparkException, Py4JJavaError):
            part = spark.createDataFrame([(name,) + (None,) * len(PROFILE_COLUMNS)], CATALOG_SCHEMA)
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def profile_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of the catalog's tables."""
    return catalog_profiles(spark, folder)
