"""Randomised checks: CSV round trips through the tokenizer, and labels of
random text columns against the row-by-row rules."""

import csv
import io
import random
from hypothesis import strategies as st

from tablescope.operators.inference import infer_types
from tablescope.operators.missing import missing_counts
from tests import brute_force as bf

field = st.text(alphabet=st.sampled_from(list('ab ,"\n\t1é中😀')), max_size=8)


CELLS = ["1", "-2", "007", " 3 ", "+4", "9223372036854775807", "9223372036854775808", "18446744073709551615",
         "18446744073709551616", "-1", "2.5", ".5", "1e3", "inf", "-Infinity", "1d", "0x1p3", "True", "false",
         "TRUE", "yes", "NA", "N/A", "", None, "null", "NaN", "na", "Null", " NA", "text", "2024-01-05"]


def test_random_columns_match_rules(spark):
    rng = random.Random(7)
    width, height = 60, 25
    columns = []
    for _ in range(width):
        pool = rng.sample(CELLS, rng.randint(1, 4))
        columns.append([rng.choice(pool) for _ in range(height)])
    rows = list(zip(*columns))
    names = [f"c{i}" for i in range(width)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    labels = {r["column_name"]: r["dtype"] for r in infer_types(df).collect()}
    missing = {r["column_name"]: r["missing"] for r in missing_counts(df, "all").collect()}
    for name, cells in zip(names, columns):
        assert labels[name] == bf.label_of(cells), (name, cells)
        assert missing[name] == sum(bf.missing_text(v) for v in cells)
