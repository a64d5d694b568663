"""Row-by-row restatement of the profiling rules in plain Python.

Tests compare the Spark jobs with these functions on small tables. They
favour being obviously right over being fast.
"""

from __future__ import annotations

import math
import re
from decimal import Decimal

TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
INTEGER = re.compile(r"\s*[+-]?[0-9]+\s*")
NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*|[+-]?[iI][nN][fF]([iI][nN][iI][tT][yY])?")
BOOLEAN = re.compile(r"(?i)true|false")
NUMERIC = {"int64", "uint64", "float64"}


def missing_text(v):
    return v is None or v in TOKENS


def label_of(cells):
    values = [v for v in cells if not missing_text(v)]
    n, present = len(cells), len(values)
    if n == 0:
        return "object"
    if present == 0:
        return "float64"
    if all(INTEGER.fullmatch(v) for v in values):
        ints = [int(v.strip()) for v in values]
        if all(-(2**63) <= i < 2**63 for i in ints):
            return "int64" if present == n else "float64"
        if all(0 <= i < 2**64 for i in ints) and present == n:
            return "uint64"
        return "object"
    if all(NUMBER.fullmatch(v) for v in values):
        return "float64"
    if all(BOOLEAN.fullmatch(v) for v in values):
        return "bool" if present == n else "object"
    return "object"


def boolean_valued(cells):
    values = [v for v in cells if not missing_text(v)]
    return bool(values) and all(BOOLEAN.fullmatch(v) for v in values)


def typed_text(v, label, is_bool):
    if missing_text(v):
        return None
    if label == "int64":
        return int(v.strip())
    if label == "uint64":
        return Decimal(int(v.strip()))
    if label == "float64":
        f = float(v.strip())
        return 0.0 if f == 0 else f
    if label == "bool" or is_bool:
        return v.lower() == "true"
    return v


def text_bytes(s):
    n = len(s)
    widest = max((ord(c) for c in s), default=0)
    if widest < 0x80:
        return 49 + n
    if widest < 0x100:
        return 65 + n
    if widest < 0x10000:
        return 66 + 2 * n
    return 68 + 4 * n


def text_column_bytes(cells, label):
    if label in NUMERIC:
        return 8 * len(cells)
    if label == "bool":
        return len(cells)
    is_bool = boolean_valued(cells)
    total = 0
    for v in cells:
        if missing_text(v):
            total += 32
        else:
            total += 36 if is_bool else text_bytes(v)
    return total


def kilobytes(total):
    hundredths = Decimal(total + 132) * 100 / 1024
    return float(hundredths.quantize(Decimal(1), rounding="ROUND_HALF_EVEN") / 100)


def profile_text_table(names, rows):
    """The profile of a table whose cells are all text."""
    columns = list(zip(*rows)) if rows else [() for _ in names]
    labels = [label_of(list(c)) for c in columns]
    bools = [boolean_valued(list(c)) for c in columns]
    typed = [tuple(typed_text(v, lab, b) for v, lab, b in zip(r, labels, bools)) for r in rows]
    missing = {n: sum(missing_text(v) for v in c) for n, c in zip(names, columns)}
    total = sum(text_column_bytes(list(c), lab) for c, lab in zip(columns, labels))
    return {
        "rows": len(rows),
        "columns": len(names),
        "duplicates": len(rows) - len(set(typed)),
        "memory_usage_kb": kilobytes(total),
        "numeric": [n for n, lab in zip(names, labels) if lab in NUMERIC],
        "categorical": [n for n, lab in zip(names, labels) if lab not in NUMERIC],
        "missing_values": {n: m for n, m in missing.items() if m > 0},
        "data_types": dict(zip(names, labels)),
    }


def equality_value(v):
    """A typed cell in a hashable form where NaN is None and -0.0 is 0.0."""
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else v
    if isinstance(v, list):
        return tuple(equality_value(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, equality_value(x)) for k, x in v.items())
    return v


def duplicate_count(rows):
    keys = [tuple(equality_value(v) for v in r) for r in rows]
    return len(keys) - len(set(keys))
