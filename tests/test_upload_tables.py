"""Uploads of one filename merged into one typed table, against a plain restatement."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from tablescope.plans.upload_tables import _write_once
from tests import brute_force as bf

SPARK_TYPES = {"int64": "BIGINT", "uint64": "DECIMAL(20,0)", "float64": "DOUBLE", "bool": "BOOLEAN"}


def merged(cells, headers, files):
    """(filename, column): type, uploads, rows, non-missing cells."""
    rows, columns = {}, {}
    for file_id, names in headers.items():
        if files[file_id]:
            rows.setdefault(files[file_id], 0)
            for name in names:
                columns.setdefault((files[file_id], name), []).append(file_id)
    values = {}
    for (file_id, row_no, name), value in cells.items():
        values.setdefault((files[file_id], name), []).append(value)
    seen = {(f, r) for f, r, _ in cells}
    for file_id, _ in seen:
        if files[file_id]:
            rows[files[file_id]] += 1
    found = {}
    for (filename, name), uploads in columns.items():
        own = values.get((filename, name), [])
        own = own + [None] * (rows[filename] - len(own))
        label = bf.label_of(own)
        kind = SPARK_TYPES.get(label, "BOOLEAN" if bf.boolean_valued(own) else "STRING")
        found[filename, name] = (kind, len(uploads), rows[filename], sum(not bf.missing_text(v) for v in own))
    return found


def test_a_repeated_attempt_leaves_one_file(tmp_path, monkeypatch):
    import pyarrow as pa

    from tablescope.plans import upload_tables

    class Attempt:
        count = 0

        @classmethod
        def get(cls):
            cls.count += 1
            return cls

        @classmethod
        def taskAttemptId(cls):
            return cls.count

    monkeypatch.setattr(upload_tables, "TaskContext", Attempt)
    for _ in range(2):
        _write_once(pa.table({"a": [1, 2]}), str(tmp_path / "t"), "part-1")
    assert [p.name for p in (tmp_path / "t").iterdir()] == ["part-1.parquet"]
