"""Formats, outliers, joinable columns, candidate keys and drift against plain restatements."""

import math
import unicodedata
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest
from tablescope.plans import export, readings
from tests import brute_force as bf


def plain_format(text):
    kind = lambda c: "9" if c in "0123456789" else "A" if unicodedata.category(c) == "Lu" else "a" if unicodedata.category(c)[0] == "L" else None
    return "".join(k if k else "".join(g) for k, g in groupby(text, kind))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_text_formats(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = export.export_rows(spark, folder).collect()
    want = {}
    for i, name in enumerate(rows[0].__fields__):
        cells = [r[i] for r in rows if not bf.missing_text(r[i])]
        counts = Counter(map(plain_format, cells))
        for form, n in counts.items():
            want[i, name, form] = (n, n / len(cells), n / len(cells) < 0.05 and max(counts.values()) / len(cells) >= 0.5)
    assert {tuple(r[:3]): tuple(r[3:]) for r in export.export_text_formats(spark, folder).collect()} == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_outlier_readings(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = {r.reading_id: r for r in readings.readings(spark, folder).collect()}.values()
    want = {}
    for column in ("temperature", "humidity", "battery_pct"):
        for device in {r.device_id for r in rows}:
            values = [(r.reading_id, float(r[column])) for r in rows if r.device_id == device and r[column] is not None and r[column] == r[column]]
            finite = [v for _, v in values if math.isfinite(v)]
            low, high = (None, None)
            if finite:
                q25, q75 = np.percentile(finite, [25, 75])
                low, high = q25 - 1.5 * (q75 - q25), q75 + 1.5 * (q75 - q25)
            for reading, v in values:
                if math.isinf(v) or v < low - 1e-6 or v > high + 1e-6:
                    want[reading, device, column] = (v, low, high)
    found = {tuple(r[:3]): tuple(r[3:]) for r in readings.readings_outliers(spark, folder).collect()}
    assert found.keys() == want.keys() and want
    for key, values in want.items():
        assert all(a == b or math.isclose(a, b, abs_tol=1e-9) for a, b in zip(found[key], values)), key


def plain_keys(names, rows):
    rows = {tuple(map(bf.equality_value, r)) for r in rows}
    found = []
    for size in range(1, len(names) + 1):
        for s in combinations(range(len(names)), size):
            if not any(set(f) <= set(s) for f in found) and len({tuple(r[c] for c in s) for r in rows}) == len(rows):
                found.append(s)
    return {(",".join(names[c] for c in s), len(s)) for s in found} if rows else set()
