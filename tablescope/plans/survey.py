"""Jobs over ``wide_survey``: a 143-column form export whose answer columns
(q001 ... q140) are text as read from CSV, next to a typed id, timestamp and
form code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.naming import col
from tablescope.operators.correlation import correlate_columns
from tablescope.operators.grouped import record_profiles, table_records
from tablescope.operators.missing import missing_counts
from tablescope.operators.profile import profile
from tablescope.plans.sqltext import missing_counts_sql
from tablescope.sources.tables import read_table

TABLE = "wide_survey"
FORM_COLUMN = "form_code"


def wide_survey(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def answer_columns(df: DataFrame) -> list[str]:
    """The answer columns: q followed by digits."""
    return [c for c in df.columns if c.startswith("q") and c[1:].isdigit()]


def profile_survey(spark: SparkSession, folder: str) -> DataFrame:
    df = wide_survey(spark, folder)
    return profile(df, answer_columns(df))


def survey_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    df = wide_survey(spark, folder)
    return missing_counts(df, answer_columns(df))


def profile_each_form(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per form, labelled on that form's rows only.

    The id and timestamp columns join the answer columns as text: an id
    renders as an integer and a timestamp as a date-time, which give the same
    labels, sizes, missing counts and equality as the typed columns.
    """
    df = wide_survey(spark, folder)
    others = [c for c in df.columns if c != FORM_COLUMN]
    answers = set(answer_columns(df))
    for name in others:
        if name not in answers and df.schema[name].dataType.simpleString() == "string":
            raise ValueError(f"typed text column {name!r} cannot join the answer columns")
    records = table_records(df, [FORM_COLUMN], [col(c) for c in others])
    names = F.array(*[F.lit(c) for c in others])
    headers = df.select(FORM_COLUMN).distinct().select(FORM_COLUMN, names.alias("names"))
    return record_profiles(records, headers, [FORM_COLUMN])


def correlate_answers(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each pair of numeric answers moves together, each response once."""
    df = wide_survey(spark, folder)
    return correlate_columns(df.dropDuplicates(["response_id"]), answer_columns(df))


# ---------------------------------------------------------------------------
# Reference SQL: skipped answers per column. The id, timestamp and form
# columns are missing only when null; q001 ... q140 also by missing tokens.
SURVEY_COLUMNS = [("response_id", "typed"), ("submitted_at", "typed"), ("form_code", "typed")] + [
    (f"q{i:03d}", "text") for i in range(1, 141)
]

SURVEY_MISSING_COUNTS_SQL = missing_counts_sql(TABLE, SURVEY_COLUMNS)
