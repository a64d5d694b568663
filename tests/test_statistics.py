"""Column statistics, ranks and correlations against plain restatements."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tablescope.operators.correlation import correlate_columns
from tablescope.operators.statistics import column_statistics
from tablescope.plans import export, survey


def close(got, want):
    return got == want or (isinstance(got, float) and isinstance(want, float) and math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12))


def described(values, numeric):
    """The statistics of one column from the list of its typed cells."""
    values = [v for v in values if v is not None and v == v]
    counts = Counter(str(v).lower() if isinstance(v, bool) else v for v in values)
    if not numeric:
        top, n = min(counts.items(), key=lambda c: (-c[1], c[0].encode()), default=(None, 0))
        return [len(values), len(counts), top, n, None, *[None] * 7]
    finite = [float(v) for v in values if math.isfinite(v)]
    spread = [float(np.std(finite, ddof=1))] if len(finite) > 1 else [None]
    rest = [*np.percentile(finite, [0, 25, 50, 75, 100]).tolist(), float(np.mean(finite)), *spread] if finite else [None] * 7
    return [len(values), len(counts), None, max(counts.values(), default=0), len(values) - len(finite), *rest]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_export_statistics(spark, request, which):
    folder = request.getfixturevalue(which)
    typed = export.typed_export(spark, folder)
    rows, kinds = typed.collect(), dict(typed.dtypes)
    found = export.export_column_statistics(spark, folder).orderBy("position").collect()
    assert [r.column_name for r in found] == typed.columns
    for i, row in enumerate(found):
        want = described([r[i] for r in rows], kinds[row.column_name] not in ("string", "boolean"))
        assert all(map(close, row[2:], want)), (row, want)


def test_statistics_of_few_cells(spark):
    rows = [(1, None, "b", 0.0, True), (2**62 + 1, None, "a", -0.0, None), (2**62 + 2, None, None, float("inf"), False), (1, None, "B", float("nan"), False)]
    table = spark.createDataFrame(rows, "a bigint, `b.c` double, d string, e float, f boolean")
    found = {r.column_name: r for r in column_statistics(table).collect()}
    assert (found["a"].distinct_values, found["a"].top_count, found["a"].max) == (3, 2, 2.0**62)
    assert found["b.c"][2:] == (0, 0, None, 0, 0, *[None] * 7)
    assert found["d"][2:6] == (3, 3, "B", 1) and found["d"].infinite is None
    assert found["e"][2:] == (3, 2, None, 2, 1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    assert found["f"][2:6] == (3, 2, "false", 2)
    assert [r.present for r in column_statistics(table.limit(0)).collect()] == [0] * 5


NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*", re.I | re.A)


def plain_correlations(rows, columns):
    x = np.array([[float(v) if v is not None and NUMBER.fullmatch(v) and math.isfinite(float(v)) else np.nan for v in r] for r in rows]).reshape(-1, len(columns))
    found = {}
    for i, a in enumerate(columns):
        for j in range(i + 1, len(columns)):
            both = x[~np.isnan(x[:, i]) & ~np.isnan(x[:, j])][:, [i, j]]
            if len(both) > 1:
                r = float(np.corrcoef(both.T)[0, 1]) if (both.min(0) < both.max(0)).all() else None
                found[a, columns[j]] = (len(both), r)
    return found


@pytest.mark.parametrize("which", ["small", "odd"])
def test_survey_correlations(spark, request, which):
    folder = request.getfixturevalue(which)
    df = survey.wide_survey(spark, folder)
    columns = survey.answer_columns(df)
    rows = {r.response_id: [r[c] for c in columns] for r in df.collect()}
    want = plain_correlations(rows.values(), columns)
    found = {(r.column_a, r.column_b): (r.n, r.correlation) for r in survey.correlate_answers(spark, folder).collect()}
    assert found.keys() == want.keys()
    for pair, (n, r) in want.items():
        assert found[pair][0] == n and ((r is None) == (found[pair][1] is None)) and (r is None or abs(found[pair][1] - r) < 1e-9), (pair, found[pair], n, r)


def test_correlations_of_shifted_constant_and_rare_columns(spark):
    rows = [(str(1e9 + i), str(-i / 3), "0.1", "7" if i == 3 else None, " 1e1 " if i % 2 else "inf") for i in range(50)]
    table = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    found = {(r.column_a, r.column_b): (r.n, r.correlation) for r in correlate_columns(table, table.columns).collect()}
    assert found["a", "b"][0] == 50 and math.isclose(found["a", "b"][1], -1, abs_tol=1e-9)
    assert found["a", "c"] == (50, None) and found["a", "e"] == (25, None) and ("a", "d") not in found
    assert correlate_columns(table.limit(0), table.columns).count() == 0
