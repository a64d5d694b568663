from pathlib import Path

import pytest

from tablescope.operators.profile import profile
from tablescope.plans.export import profile_export, profile_export_csv_folder
from tablescope.plans.files import profile_files
from tablescope.session import materialize, shared_folder
from tablescope.sources import csv_files
from tablescope.sources.csv_files import find_malformed_rows, parse_csv, scan_csv, write_csv_folder


def test_scan_csv_rules(spark, tmp_path):
    # Made-up file: quoted separators, escaped quotes, a newline inside quotes, a
    # whitespace-only line, repeated and empty header names, and padding that must survive.
    (tmp_path / "a.csv").write_bytes(b'a,a,,x.y\n1,"p,q"," say ""hi""",\n  \n2,"l1\nl2", b ,\n')
    df = scan_csv(spark, str(tmp_path))
    assert df.columns == ["a", "a.1", "Unnamed: 2", "x.y"]
    rows = sorted(tuple(r) for r in df.select("a", "`a.1`", "`Unnamed: 2`", "`x.y`").collect())
    assert rows == [("1", "p,q", ' say "hi"', None), ("2", "l1\nl2", " b ", None)]


def test_scan_csv_matches_columns_by_each_header(spark, tmp_path):
    # Made-up files whose columns stand in another order or are missing.
    (tmp_path / "1.csv").write_bytes(b"a,b\n1,2\n")
    (tmp_path / "2.csv").write_bytes(b"b,a\r\n4,3\r\n")
    (tmp_path / "3.csv").write_bytes(b"c,b\n6,5")
    (tmp_path / "4.csv").write_bytes(b"")
    df = scan_csv(spark, str(tmp_path))
    assert df.columns == ["a", "b", "c"]
    assert sorted(map(tuple, df.collect()), key=str) == [("1", "2", None), ("3", "4", None), (None, "5", "6")]


def test_find_malformed_rows(spark, tmp_path):
    # Made-up file with one short and three long records; the last has quotes inside plain fields.
    (tmp_path / "b.csv").write_bytes(b'a,b\n1,2\n3\n4,5,6\n"7,8",9\n10,"x,y",z\n5" x,6",7\n')
    bad = find_malformed_rows(spark, str(tmp_path)).collect()
    assert sorted((r["row_no"], r["expected_fields"], r["found_fields"]) for r in bad) == [(3, 2, 3), (5, 2, 3), (6, 2, 3)]


def test_find_malformed_rows_passes_over_narrow_records(spark, tmp_path):
    # Made-up files with headers of two and three columns; each has one record that is too long for it.
    (tmp_path / "a.csv").write_bytes(b"a,b\n1,2\n1,2,3\n")
    (tmp_path / "b.csv").write_bytes(b"a,b,c\n1,2,3\n1,2,3,4\n")
    bad = find_malformed_rows(spark, str(tmp_path))
    assert sorted((r["row_no"], r["expected_fields"], r["found_fields"]) for r in bad.collect()) == [(2, 2, 3), (2, 3, 4)]
    assert "GreaterThan(found_fields,2)" in bad._jdf.queryExecution().executedPlan().toString()


def test_find_malformed_rows_without_headers(spark, tmp_path):
    (tmp_path / "empty.csv").write_bytes(b"")
    assert find_malformed_rows(spark, str(tmp_path)).collect() == []


def test_open_quote_does_not_gather_its_file(spark, tmp_path):
    # Made-up files: one with a quote that nothing closes, one whose header has such a quote, and a good one.
    (tmp_path / "bad.csv").write_text('a,b\n1,"x\ny"\n2,"z\n' + "3,4\n" * 50_000)
    (tmp_path / "head.csv").write_text('a,"b\n' + "3,4\n" * 1_000)
    (tmp_path / "good.csv").write_text("a,b\n5,6\n")
    records = parse_csv(spark, str(tmp_path))
    assert max(len(r.record) for r in records.collect()) == len('1,"x\ny"')
    assert sorted(map(tuple, scan_csv(spark, str(tmp_path)).collect())) == [("1", "x\ny"), ("5", "6")]
    assert [tuple(r)[1:] for r in find_malformed_rows(spark, str(tmp_path)).collect()] == [(2, '2,"z', 2, None)]
    outcomes = {r.filename.rsplit("/", 1)[1]: (r.success, r.error is None) for r in profile_files(spark, str(tmp_path)).collect()}
    assert outcomes == {"bad.csv": (False, False), "head.csv": (False, False), "good.csv": (True, True)}


def test_csv_folder_round_trip(spark, small):
    from tablescope.plans.export import export_rows
    from tablescope.session import new_output_path

    df = export_rows(spark, small)
    path = new_output_path(spark, "csv_round_trip")
    write_csv_folder(df, path, "source_file")
    assert not find_malformed_rows(spark, path).take(1)
    back = scan_csv(spark, path)
    assert back.columns == df.columns
    assert profile(back, "all").first().asDict() == profile(df, "all").first().asDict()


@pytest.mark.parametrize("most", [0, csv_files.BROADCAST_BYTES])
def test_profiled_csv_folder_is_parsed_once(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(csv_files, "BROADCAST_BYTES", most)
    # Made-up export rows of two files, one row repeated.
    rows = [("a.csv", "1", "x, y"), ("a.csv", "1", "x, y"), ("b.csv", None, 'say "hi"')]
    spark.createDataFrame(rows, "source_file string, age string, notes string").write.parquet(f"{tmp_path}/export_rows.parquet")
    parsed = lambda: set(Path(shared_folder(spark).removeprefix("file:")).glob("csv_records-*"))
    before = parsed()
    saved = []
    monkeypatch.setattr(csv_files, "materialize", lambda df: saved.append(df.columns) or materialize(df))
    assert profile_export_csv_folder(spark, str(tmp_path)).first() == profile_export(spark, str(tmp_path)).first()
    assert len(parsed() - before) == 1
    assert saved == [["filename", "open", "expected_fields", "names"]]
