"""Jobs over ``export_rows``: a subscription-account export split into many CSV
files and read as text, one STRING column per field, with the file each line
came from in ``source_file``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.naming import col
from tablescope.operators.approx import approx_duplicate_count
from tablescope.operators.columns import select_categorical, select_numeric
from tablescope.operators.duplicates import drop_duplicate_rows, duplicate_count, duplicates_by_group, flag_duplicates
from tablescope.operators.formats import text_formats
from tablescope.operators.grouped import conflicting_labels, record_profiles, table_records
from tablescope.operators.inference import apply_types, infer_types
from tablescope.operators.memory import column_memory, table_memory_kb
from tablescope.operators.missing import (
    columns_with_missing,
    missing_counts,
    missing_counts_by,
    missing_mask,
    normalize_missing,
)
from tablescope.operators.profile import profile
from tablescope.operators.statistics import column_statistics
from tablescope.plans.sqltext import (
    missing_counts_sql,
    null_token,
    quote_ident,
    text_inference_sql,
    text_memory_sql,
    text_missing,
    typed_text,
)
from tablescope.session import new_output_path
from tablescope.sources.csv_files import file_headers, find_malformed_rows, parse_csv, scan_csv, write_csv_folder
from tablescope.sources.tables import read_table

TABLE = "export_rows"
FILE_COLUMN = "source_file"


def export_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def typed_export(spark: SparkSession, folder: str) -> DataFrame:
    """The export with every column converted to the type inferred from all its values."""
    return apply_types(export_rows(spark, folder), "all")


def infer_export_types(spark: SparkSession, folder: str) -> DataFrame:
    return infer_types(export_rows(spark, folder), "all")


def normalize_export_missing(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_missing(export_rows(spark, folder), "all")


def write_typed_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the typed export as Parquet under the shared folder and reads it back."""
    path = new_output_path(spark, "typed_export")
    typed_export(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


def export_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    return select_numeric(typed_export(spark, folder))


def export_categorical_columns(spark: SparkSession, folder: str) -> DataFrame:
    return select_categorical(typed_export(spark, folder))


def export_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    return missing_counts(export_rows(spark, folder), "all")


def export_columns_with_missing(spark: SparkSession, folder: str) -> DataFrame:
    return columns_with_missing(export_rows(spark, folder), "all")


def export_missing_mask(spark: SparkSession, folder: str) -> DataFrame:
    return missing_mask(export_rows(spark, folder), "all")


def export_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_count(typed_export(spark, folder))


def export_flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return flag_duplicates(typed_export(spark, folder))


def write_deduplicated_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes each distinct typed row once as Parquet and reads the table back."""
    path = new_output_path(spark, "deduplicated_export")
    drop_duplicate_rows(typed_export(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def export_column_memory(spark: SparkSession, folder: str) -> DataFrame:
    return column_memory(export_rows(spark, folder), "all")


def export_table_memory_kb(spark: SparkSession, folder: str) -> DataFrame:
    return table_memory_kb(export_rows(spark, folder), "all")


def profile_export(spark: SparkSession, folder: str) -> DataFrame:
    return profile(export_rows(spark, folder), "all")


def export_column_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """What the values of each typed column look like: frequent values, quartiles, spread."""
    return column_statistics(typed_export(spark, folder))


def export_text_formats(spark: SparkSession, folder: str) -> DataFrame:
    """The formats in which each column's cells are written, rare ones marked."""
    return text_formats(export_rows(spark, folder))


def export_approx_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return approx_duplicate_count(typed_export(spark, folder))


def export_duplicates_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: rows, repeats within the file, and lines also found in another file."""
    return duplicates_by_group(typed_export(spark, folder), FILE_COLUMN)


def export_missing_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    df = export_rows(spark, folder)
    return missing_counts_by(df, [FILE_COLUMN], "all")


def _file_records(df: DataFrame):
    others = [c for c in df.columns if c != FILE_COLUMN]
    records = table_records(df, [FILE_COLUMN], [col(c) for c in others])
    names = F.array(*[F.lit(c) for c in others])
    headers = df.select(FILE_COLUMN).distinct().select(FILE_COLUMN, names.alias("names"))
    return records, headers, others


def profile_each_export_file(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per export file, each labelled and typed on its own rows only."""
    records, headers, _ = _file_records(export_rows(spark, folder))
    return record_profiles(records, headers, [FILE_COLUMN])


def export_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose inferred label differs between export files."""
    records, _, others = _file_records(export_rows(spark, folder))
    names = F.array(*[F.lit(c) for c in others])
    found = conflicting_labels(records, FILE_COLUMN)
    return found.select(
        F.element_at(names, F.col("position") + 1).alias("column_name"), "labels", "files", "table_label"
    )


def profile_export_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the export as a folder of CSV files (one sub-folder per export
    file), reads the folder back as text, checks record widths, and profiles it."""
    path = new_output_path(spark, "export_csv")
    write_csv_folder(export_rows(spark, folder), path, FILE_COLUMN)
    records = parse_csv(spark, path)
    headers = file_headers(records)
    if find_malformed_rows(spark, path, records, headers).take(1):
        raise ValueError(f"{path} has records with more fields than the header")
    return profile(scan_csv(spark, path, records, headers), "all")


# ---------------------------------------------------------------------------
# Reference SQL over the catalog tables, stating what the jobs above return
# on data as described. Column types of the typed export, as inferred.
EXPORT_TYPES = [
    ("source_file", "STRING"),
    ("account_ref", "STRING"),
    ("full_name", "STRING"),
    ("age", "DOUBLE"),
    ("monthly_fee", "DOUBLE"),
    ("tenure_months", "BIGINT"),
    ("is_active", "BOOLEAN"),
    ("signup_date", "STRING"),
    ("plan", "STRING"),
    ("country_code", "STRING"),
    ("referral_code", "STRING"),
    ("notes", "STRING"),
    ("fax", "DOUBLE"),
    ("churned", "DOUBLE"),
]
_EXPORT_NAMES = [n for n, _ in EXPORT_TYPES]
_TYPED_EXPORT = ", ".join(f"{typed_text(n, t)} AS {quote_ident(n)}" for n, t in EXPORT_TYPES)

_NUMERIC_TYPES = ("BIGINT", "DOUBLE")

EXPORT_TYPED_SQL = f"SELECT {', '.join(f'{typed_text(n, t, False)} AS {quote_ident(n)}' for n, t in EXPORT_TYPES)} FROM {TABLE}"

EXPORT_NUMERIC_SQL = (
    f"SELECT {', '.join(f'{typed_text(n, t, False)} AS {quote_ident(n)}' for n, t in EXPORT_TYPES if t in _NUMERIC_TYPES)} "
    f"FROM {TABLE}"
)

EXPORT_CATEGORICAL_SQL = (
    f"SELECT {', '.join(f'{typed_text(n, t, False)} AS {quote_ident(n)}' for n, t in EXPORT_TYPES if t not in _NUMERIC_TYPES)} "
    f"FROM {TABLE}"
)

_ALL_EXPORT_COLUMNS = ", ".join(quote_ident(n) for n in _EXPORT_NAMES)

# Equal typed rows of the export are identical, so which copy is kept or
# flagged does not change the rows returned.
EXPORT_FLAGGED_SQL = (
    f"SELECT *, row_number() OVER (PARTITION BY {_ALL_EXPORT_COLUMNS}) > 1 AS is_duplicate "
    f"FROM ({EXPORT_TYPED_SQL})"
)

EXPORT_DEDUPLICATED_SQL = f"SELECT DISTINCT * FROM ({EXPORT_TYPED_SQL})"

EXPORT_MISSING_COUNTS_SQL = missing_counts_sql(TABLE, [(n, "text") for n in _EXPORT_NAMES])

EXPORT_COLUMNS_WITH_MISSING_SQL = f"SELECT * FROM (\n{EXPORT_MISSING_COUNTS_SQL}\n) WHERE missing > 0"

EXPORT_MISSING_COUNTS_BY_FILE_SQL = missing_counts_sql(TABLE, [(n, "text") for n in _EXPORT_NAMES], FILE_COLUMN)

EXPORT_INFERRED_TYPES_SQL = text_inference_sql(TABLE, _EXPORT_NAMES)

EXPORT_COLUMN_MEMORY_SQL = text_memory_sql(TABLE, _EXPORT_NAMES)

EXPORT_TABLE_MEMORY_KB_SQL = (
    f"SELECT round_even((sum(bytes) + 132) / 1024.0, 2) AS memory_usage_kb FROM (\n{EXPORT_COLUMN_MEMORY_SQL}\n)"
)

EXPORT_DUPLICATE_COUNT_SQL = (
    f"WITH typed AS (SELECT {_TYPED_EXPORT} FROM {TABLE}), "
    f"groups AS (SELECT *, count(*) AS n FROM typed GROUP BY ALL) "
    "SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicates FROM groups"
)

EXPORT_DUPLICATES_BY_FILE_SQL = (
    f"WITH typed AS (SELECT {_TYPED_EXPORT} FROM {TABLE}), "
    f"pairs AS (SELECT *, count(*) AS n FROM typed GROUP BY ALL), "
    "marked AS (SELECT source_file, n, count(*) OVER (PARTITION BY "
    + ", ".join(quote_ident(n) for n in _EXPORT_NAMES[1:])
    + ") AS files FROM pairs) "
    "SELECT source_file, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS duplicates_within, "
    "CAST(sum(CASE WHEN files > 1 THEN n ELSE 0 END) AS BIGINT) AS shared_lines FROM marked GROUP BY source_file"
)

EXPORT_NORMALIZED_SQL = f"SELECT {', '.join(f'{null_token(quote_ident(n))} AS {quote_ident(n)}' for n in _EXPORT_NAMES)} FROM {TABLE}"

EXPORT_MISSING_MASK_SQL = f"SELECT {', '.join(f'{text_missing(quote_ident(n))} AS {quote_ident(n)}' for n in _EXPORT_NAMES)} FROM {TABLE}"
