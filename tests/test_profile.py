import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tablescope.operators.grouped import cell_evidence, column_table, record_profiles, repeats, summarize_columns, table_records
from tablescope.operators.memory import column_memory, table_memory_kb
from tablescope.operators.missing import missing_counts
from tablescope.operators.profile import profile
from tablescope.plans import export, readings, survey
from tests import brute_force as bf

PEOPLE = [
    ("1", "Ann", "34", "88.5", "True", "2024-01-05"),
    ("2", "Bob", "", "92.0", "False", "2024-02-11"),
    ("3", "NA", "29", "", "True", "2024-03-20"),
    ("2", "Bob", "", "92", "False", "2024-02-11"),
    ("2", "Bob", "N/A", "92.00", "FALSE", "2024-02-11"),
]
PEOPLE_SCHEMA = "id string, name string, age string, score string, active string, joined string"


def as_dict(row):
    return {k: (dict(v) if isinstance(v, dict) else v) for k, v in row.asDict().items()}


def test_people_profile(spark):
    df = spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA)
    got = as_dict(profile(df, "all").first())
    assert got == {
        "rows": 5, "columns": 6, "duplicates": 2, "memory_usage_kb": 0.77,
        "numeric": ["id", "age", "score"], "categorical": ["name", "active", "joined"],
        "missing_values": {"name": 1, "age": 3, "score": 1},
        "data_types": {"id": "int64", "name": "object", "age": "float64", "score": "float64", "active": "bool", "joined": "object"},
    }
    sizes = [r["bytes"] for r in column_memory(df, "all").orderBy("position").collect()]
    assert sizes == [40, 240, 40, 40, 5, 295]


def test_boolean_with_nulls_is_object(spark):
    df = spark.createDataFrame([(True,), (None,), (False,)], "d boolean")
    p = profile(df).first()
    assert p["data_types"] == {"d": "object"}
    assert p["memory_usage_kb"] == bf.kilobytes(36 + 32 + 36)
    assert table_memory_kb(df).first()[0] == p["memory_usage_kb"]


def test_empty_table(spark):
    df = spark.createDataFrame([], "a string, b string")
    p = as_dict(profile(df, "all").first())
    assert (p["rows"], p["duplicates"], p["missing_values"]) == (0, 0, {})
    assert p["data_types"] == {"a": "object", "b": "object"}


def _export_rows(folder):
    table = pq.read_table(f"{folder}/export_rows.parquet")
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_export_profile_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    names, rows = _export_rows(folder)
    expected = bf.profile_text_table(names, rows)
    assert as_dict(export.profile_export(spark, folder).first()) == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_each_export_file_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    names, rows = _export_rows(folder)
    got = {r["source_file"]: as_dict(r) for r in export.profile_each_export_file(spark, folder).collect()}
    files = sorted({r[0] for r in rows})
    assert sorted(got) == files
    for f in files:
        expected = bf.profile_text_table(names[1:], [r[1:] for r in rows if r[0] == f])
        row = got[f]
        row.pop("source_file")
        assert row == expected, f


def test_whole_table_profile_equals_one_group(spark, small):
    df = export.export_rows(spark, small)
    whole = as_dict(profile(df, "all").first())
    records = table_records(df, [], [F.col(c) for c in df.columns]).withColumn("g", F.lit(1))
    headers = spark.range(1).select(F.lit(1).alias("g"), F.array(*[F.lit(c) for c in df.columns]).alias("names"))
    grouped = as_dict(record_profiles(records, headers, ["g"]).first())
    grouped.pop("g")
    assert grouped == whole


def test_records_stay_where_they_are(spark, tmp_path, capsys):
    """The small file holds wide rows: the labels go to them, not they to the labels."""
    wide = spark.range(3000).select((F.col("id") % 300).cast("string").alias("g"), *[F.lit("7").alias(f"c{i}") for i in range(60)])
    wide.write.parquet(f"{tmp_path}/wide")
    df = spark.read.parquet(f"{tmp_path}/wide")
    records = table_records(df, ["g"], [F.col(c) for c in df.columns[1:]])
    headers = df.select("g").distinct().select("g", F.array(*[F.lit(c) for c in df.columns[1:]]).alias("names"))
    summary = summarize_columns(column_table(headers, cell_evidence(records, ["g"]), ["g"]), ["g"]).checkpoint()
    counted = repeats(records, summary, ["g"])
    counted.explain()
    plan = capsys.readouterr().out
    assert "Inner, BuildRight" in plan and "BuildLeft" not in plan
    assert {(r["rows"], r["duplicates"]) for r in counted.collect()} == {(10, 9)}


def test_profile_laws(spark, small):
    df = export.export_rows(spark, small)
    base = as_dict(profile(df, "all").first())
    assert set(base["numeric"]) | set(base["categorical"]) == set(df.columns)
    assert not set(base["numeric"]) & set(base["categorical"])
    shuffled = as_dict(profile(df.repartition(7).orderBy(F.rand(3)), "all").first())
    assert shuffled == base
    doubled = missing_counts(df.unionAll(df), "all").collect()
    once = {r["position"]: r["missing"] for r in missing_counts(df, "all").collect()}
    assert {r["position"]: r["missing"] for r in doubled} == {k: 2 * v for k, v in once.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_readings_duplicates_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [tuple(r.values()) for r in pq.read_table(f"{folder}/readings.parquet").to_pylist()]
    got = readings.readings_duplicate_count(spark, folder).first()
    assert (got["rows"], got["duplicates"]) == (len(rows), bf.duplicate_count(rows))
    p = readings.profile_readings(spark, folder).first()
    assert p["duplicates"] == got["duplicates"]


def test_readings_memory_matches_column_sizes(spark, small):
    p = readings.profile_readings(spark, small).first()
    total = sum(r["bytes"] for r in readings.readings_column_memory(spark, small).collect())
    assert p["memory_usage_kb"] == bf.kilobytes(total)


def test_survey_profile_agrees_with_per_form_rows(spark, small):
    whole = survey.profile_survey(spark, small).first()
    forms = survey.profile_each_form(spark, small).collect()
    assert sum(r["rows"] for r in forms) == whole["rows"]
    assert whole["columns"] == 143 and all(r["columns"] == 142 for r in forms)


def _timestamp_text(ts):
    text = ts.strftime("%Y-%m-%d %H:%M:%S")
    if ts.microsecond:
        text += "." + f"{ts.microsecond:06d}".rstrip("0")
    return text


def _survey_as_text(folder):
    """The survey with its id and timestamp rendered as text, as they are sized
    and compared; the form codes are plain text that no rule reads as a number."""
    table = pq.read_table(f"{folder}/wide_survey.parquet")
    names = table.column_names
    rows = []
    for r in table.to_pylist():
        r["response_id"] = None if r["response_id"] is None else str(r["response_id"])
        r["submitted_at"] = None if r["submitted_at"] is None else _timestamp_text(r["submitted_at"])
        rows.append(tuple(r[n] for n in names))
    return names, rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_survey_profiles_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    names, rows = _survey_as_text(folder)
    assert as_dict(survey.profile_survey(spark, folder).first()) == bf.profile_text_table(names, rows)
    got = {r["form_code"]: as_dict(r) for r in survey.profile_each_form(spark, folder).collect()}
    form = names.index("form_code")
    keep = [i for i in range(len(names)) if i != form]
    for code in {r[form] for r in rows}:
        expected = bf.profile_text_table([names[i] for i in keep], [tuple(r[i] for i in keep) for r in rows if r[form] == code])
        have = got[code]
        have.pop("form_code")
        assert have == expected, code


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_readings_by_day_matches_sql(spark, request, which):
    import duckdb

    from tablescope.plans.sqltext import missing_counts_sql

    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW readings AS SELECT * FROM read_parquet('{folder}/readings.parquet')")
    grouped = (
        f"WITH g AS (SELECT *, count(*) AS n FROM (SELECT {readings.EQUALITY_FORM_SQL} FROM readings) GROUP BY ALL) "
        "SELECT reading_date, sum(n)::BIGINT, sum(n - 1)::BIGINT FROM g GROUP BY reading_date"
    )
    missing = {}
    for r in con.execute(missing_counts_sql("readings", readings.READINGS_COLUMNS, "reading_date")).fetchall():
        if r[3] > 0:
            missing.setdefault(r[0], {})[r[2]] = r[3]
    want = {r[0]: (r[1], r[2], missing.get(r[0], {})) for r in con.execute(grouped).fetchall()}
    got = {
        r["reading_date"]: (r["rows"], r["duplicates"], dict(r["missing_values"]))
        for r in readings.profile_readings_by_day(spark, folder).collect()
    }
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_type_conflicts_match_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    names, rows = _export_rows(folder)
    files = sorted({r[0] for r in rows})
    expected = {}
    for i, name in enumerate(names[1:], start=1):
        labels = {bf.label_of([r[i] for r in rows if r[0] == f]) for f in files}
        if len(labels) > 1:
            expected[name] = (sorted(labels), len(files), bf.label_of([r[i] for r in rows]))
    got = {r["column_name"]: (r["labels"], r["files"], r["table_label"]) for r in export.export_type_conflicts(spark, folder).collect()}
    assert got == expected


def test_catalog_rows_equal_table_profiles(spark, small):
    from tablescope.plans.catalog import catalog_profiles

    got = {r["table_name"]: as_dict(r) for r in catalog_profiles(spark, small).collect()}
    singles = {
        "export_rows": export.profile_export(spark, small),
        "readings": readings.profile_readings(spark, small),
        "wide_survey": survey.profile_survey(spark, small),
    }
    for name, df in singles.items():
        row = got[name]
        row.pop("table_name")
        assert row == as_dict(df.first()), name


def test_catalog_survives_a_corrupt_table(spark, small, tmp_path):
    from tablescope.plans.catalog import catalog_profiles

    (tmp_path / "readings.parquet").write_bytes(b"PAR1 not a table")  # deliberately corrupt
    spark.read.parquet(f"{small}/export_rows.parquet").write.parquet(str(tmp_path / "export_rows.parquet"))
    got = {r["table_name"]: r["rows"] for r in catalog_profiles(spark, str(tmp_path)).collect()}
    assert got["readings"] is None and got["wide_survey"] is None and got["export_rows"] > 0
