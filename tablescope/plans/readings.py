"""Jobs over ``readings``: a typed sensor telemetry table with late and
redelivered rows, NaN and signed zeros, arrays and structs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.equality import equality_form
from tablescope.functions.naming import col
from tablescope.operators.approx import approx_missing_share
from tablescope.operators.columns import column_types, select_categorical, select_numeric, table_shape
from tablescope.operators.duplicates import duplicate_count, flag_duplicates
from tablescope.operators.memory import column_memory
from tablescope.operators.missing import missing_counts, missing_counts_by, missing_mask
from tablescope.operators.outliers import find_outliers
from tablescope.operators.profile import profile
from tablescope.plans.sqltext import float_missing, missing_counts_sql, text_bytes_sql
from tablescope.sources.tables import read_table

TABLE = "readings"
DEVICE_COLUMN = "device_id"
DAY_COLUMN = "reading_date"


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def readings_column_types(spark: SparkSession, folder: str) -> DataFrame:
    return column_types(readings(spark, folder))


def readings_missing_mask(spark: SparkSession, folder: str) -> DataFrame:
    return missing_mask(readings(spark, folder))


def readings_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    return missing_counts(readings(spark, folder))


def readings_shape(spark: SparkSession, folder: str) -> DataFrame:
    return table_shape(readings(spark, folder))


def readings_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_count(readings(spark, folder))


def readings_flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return flag_duplicates(readings(spark, folder))


def readings_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    return select_numeric(readings(spark, folder))


def readings_categorical_columns(spark: SparkSession, folder: str) -> DataFrame:
    return select_categorical(readings(spark, folder))


def readings_column_memory(spark: SparkSession, folder: str) -> DataFrame:
    return column_memory(readings(spark, folder))


def profile_readings(spark: SparkSession, folder: str) -> DataFrame:
    return profile(readings(spark, folder))


def readings_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor values far outside the usual range of their own device, each reading once."""
    df = readings(spark, folder).dropDuplicates(["reading_id"])
    return find_outliers(df, "reading_id", DEVICE_COLUMN, ["temperature", "humidity", "battery_pct"])


def readings_missing_counts_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return missing_counts_by(readings(spark, folder), [DEVICE_COLUMN])


def repeats_and_missing_by(df: DataFrame, group: str) -> DataFrame:
    """(group, rows, duplicates, missing_values) for a typed table.

    The group column is one of the compared columns, so one grouping on all
    columns gives every distinct row with its multiplicity, and a second,
    small aggregate per group sums rows, repeats and missing cells.
    """
    fields = df.schema.fields
    keys = [equality_form(col(f.name), f.dataType).alias(f"__k{i}") for i, f in enumerate(fields)]
    names = [f"__k{i}" for i in range(len(fields))]
    g = next(i for i, f in enumerate(fields) if f.name == group)
    distinct = df.select(*keys).groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
    per_group = distinct.groupBy(F.col(names[g]).alias(group)).agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.col("n") - 1).cast("long").alias("duplicates"),
        *[F.sum(F.when(F.col(n).isNull(), F.col("n")).otherwise(0)).cast("long").alias(f"m{i}") for i, n in enumerate(names)],
    )
    name_array = F.array(*[F.lit(f.name) for f in fields])
    missing = F.map_filter(
        F.map_from_arrays(name_array, F.array(*[F.col(f"m{i}") for i in range(len(fields))])), lambda k, v: v > 0
    )
    return per_group.select(group, "rows", "duplicates", missing.alias("missing_values"))


def profile_readings_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return repeats_and_missing_by(readings(spark, folder), DAY_COLUMN)


def readings_missing_share_sampled(spark: SparkSession, folder: str) -> DataFrame:
    return approx_missing_share(readings(spark, folder))



# ---------------------------------------------------------------------------
# Reference SQL over the catalog tables, stating what the jobs above return.
# How each telemetry column counts as missing: float columns also by NaN.
READINGS_COLUMNS = [
    ("reading_id", "typed"),
    ("device_id", "typed"),
    ("taken_at", "typed"),
    ("ingested_at", "typed"),
    ("temperature", "float"),
    ("humidity", "float"),
    ("battery_pct", "typed"),
    ("door_open", "typed"),
    ("pulse_count", "typed"),
    ("firmware", "typed"),
    ("tags", "typed"),
    ("location", "typed"),
    ("reading_date", "typed"),
]

READINGS_MISSING_COUNTS_SQL = missing_counts_sql(TABLE, READINGS_COLUMNS)

READINGS_MISSING_COUNTS_BY_DEVICE_SQL = missing_counts_sql(TABLE, READINGS_COLUMNS, DEVICE_COLUMN)

READINGS_SHAPE_SQL = f"SELECT CAST(count(*) AS BIGINT) AS rows, CAST({len(READINGS_COLUMNS)} AS BIGINT) AS columns FROM {TABLE}"

# Every telemetry column in its equality form: NaN as null and -0.0 as 0.0,
# inside the location struct too.
EQUALITY_FORM_SQL = """reading_id, device_id, taken_at, ingested_at,
  CASE WHEN isnan(temperature) THEN NULL ELSE temperature + 0.0 END AS temperature,
  CASE WHEN isnan(humidity) THEN NULL ELSE humidity + 0.0 END AS humidity,
  battery_pct, door_open, pulse_count, firmware, tags,
  CASE WHEN location IS NULL THEN NULL ELSE struct_pack(
    lat := CASE WHEN isnan(location.lat) THEN NULL ELSE location.lat + 0.0 END,
    lon := CASE WHEN isnan(location.lon) THEN NULL ELSE location.lon + 0.0 END) END AS location,
  reading_date"""

READINGS_DUPLICATE_COUNT_SQL = (
    f"WITH groups AS (SELECT *, count(*) AS n FROM (SELECT {EQUALITY_FORM_SQL} FROM {TABLE}) GROUP BY ALL) "
    "SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicates FROM groups"
)

READINGS_COLUMN_TYPES_SQL = f"""SELECT CAST(position AS INTEGER) AS position, column_name, dtype,
  CASE WHEN dtype IN ('int64', 'float64') THEN 'numeric' ELSE 'categorical' END AS kind
FROM (
  SELECT 0 AS position, 'reading_id' AS column_name, CASE WHEN count(reading_id) < count(*) THEN 'float64' ELSE 'int64' END AS dtype FROM {TABLE}
  UNION ALL SELECT 1, 'device_id', 'object'
  UNION ALL SELECT 2, 'taken_at', 'object'
  UNION ALL SELECT 3, 'ingested_at', 'object'
  UNION ALL SELECT 4, 'temperature', 'float64'
  UNION ALL SELECT 5, 'humidity', 'float64'
  UNION ALL SELECT 6, 'battery_pct', CASE WHEN count(battery_pct) < count(*) THEN 'float64' ELSE 'int64' END FROM {TABLE}
  UNION ALL SELECT 7, 'door_open', CASE WHEN count(door_open) < count(*) THEN 'object' ELSE 'bool' END FROM {TABLE}
  UNION ALL SELECT 8, 'pulse_count', CASE WHEN count(pulse_count) < count(*) THEN 'float64' ELSE 'int64' END FROM {TABLE}
  UNION ALL SELECT 9, 'firmware', 'object'
  UNION ALL SELECT 10, 'tags', 'object'
  UNION ALL SELECT 11, 'location', 'object'
  UNION ALL SELECT 12, 'reading_date', 'object'
)"""

READINGS_MISSING_MASK_SQL = "SELECT " + ", ".join(
    f"{float_missing(n) if mode == 'float' else f'({n} IS NULL)'} AS {n}" for n, mode in READINGS_COLUMNS
) + f" FROM {TABLE}"

READINGS_NUMERIC_SQL = f"SELECT reading_id, temperature, humidity, battery_pct, pulse_count FROM {TABLE}"


def _timestamp_text_length(c: str) -> str:
    micros = f"(epoch_us({c}) % 1000000)"
    return (
        f"(19 + CASE WHEN {micros} = 0 THEN 0 "
        f"ELSE 1 + length(rtrim(lpad(CAST({micros} AS VARCHAR), 6, '0'), '0')) END)"
    )


def _object_bytes(c: str, text: str) -> str:
    return f"coalesce(sum(CASE WHEN {c} IS NULL THEN 32 ELSE {text_bytes_sql(text)} END), 0)"


_TAGS_TEXT = "('[' || array_to_string(list_transform(tags, lambda x: coalesce(x, 'null')), ', ') || ']')"
_LOCATION_TEXT = (
    "('{' || coalesce(CAST(location.lat AS VARCHAR), 'null') || ', ' "
    "|| coalesce(CAST(location.lon AS VARCHAR), 'null') || '}')"
)

# Bytes per telemetry column: numbers 8, a boolean column with nulls as
# objects, everything else as the text it renders to.
READINGS_COLUMN_MEMORY_SQL = f"""SELECT CAST(position AS INTEGER) AS position, column_name, CAST(bytes AS BIGINT) AS bytes FROM (
  SELECT 0 AS position, 'reading_id' AS column_name, 8 * count(*) AS bytes FROM {TABLE}
  UNION ALL SELECT 1, 'device_id', {_object_bytes("device_id", "device_id")} FROM {TABLE}
  UNION ALL SELECT 2, 'taken_at', coalesce(sum(CASE WHEN taken_at IS NULL THEN 32 ELSE 49 + {_timestamp_text_length("taken_at")} END), 0) FROM {TABLE}
  UNION ALL SELECT 3, 'ingested_at', coalesce(sum(CASE WHEN ingested_at IS NULL THEN 32 ELSE 49 + {_timestamp_text_length("ingested_at")} END), 0) FROM {TABLE}
  UNION ALL SELECT 4, 'temperature', 8 * count(*) FROM {TABLE}
  UNION ALL SELECT 5, 'humidity', 8 * count(*) FROM {TABLE}
  UNION ALL SELECT 6, 'battery_pct', 8 * count(*) FROM {TABLE}
  UNION ALL SELECT 7, 'door_open', CASE WHEN count(door_open) < count(*)
    THEN 32 * (count(*) - count(door_open)) + 36 * count(door_open) ELSE count(*) END FROM {TABLE}
  UNION ALL SELECT 8, 'pulse_count', 8 * count(*) FROM {TABLE}
  UNION ALL SELECT 9, 'firmware', {_object_bytes("firmware", "firmware")} FROM {TABLE}
  UNION ALL SELECT 10, 'tags', {_object_bytes("tags", _TAGS_TEXT)} FROM {TABLE}
  UNION ALL SELECT 11, 'location', {_object_bytes("location", _LOCATION_TEXT)} FROM {TABLE}
  UNION ALL SELECT 12, 'reading_date', coalesce(sum(CASE WHEN reading_date IS NULL THEN 32 ELSE 59 END), 0) FROM {TABLE}
)"""
