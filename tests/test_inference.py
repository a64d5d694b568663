import pytest

from tablescope.operators.inference import apply_types, infer_types
from tablescope.operators.missing import missing_counts

CASES = [
    (["1", "-2", "007"], "int64", 0),
    (["1", "NA", "3"], "float64", 1),
    (["2.", ".5", "1e3"], "float64", 0),
    (["1", "+Inf", "-Infinity"], "float64", 0),
    (["NULL", "None", "#N/A"], "float64", 3),
    (["True", "FALSE", "tRuE"], "bool", 0),
    (["True", "n/a"], "object", 1),
    (["yes", "no"], "object", 0),
    (["1", "1d", "0x1p3"], "object", 0),
    (["na", "Null"], "object", 0),
    (["2024-01-05"], "object", 0),
    (["9223372036854775807"], "int64", 0),
    (["1", "18446744073709551615"], "uint64", 0),
    (["-1", "9223372036854775808"], "object", 0),
    (["18446744073709551616"], "object", 0),
    ([" 12 ", "+3", "\t4"], "int64", 0),
    ([], "object", 0),
]


@pytest.mark.parametrize("cells, label, missing", CASES)
def test_labels(spark, cells, label, missing):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    row = infer_types(df).first()
    assert row["dtype"] == label
    assert missing_counts(df, "all").first()["missing"] == missing


def test_apply_types_converts_values(spark):
    rows = [(" 7 ", "1.50", "TRUE", "NA", "x", "18446744073709551615"),
            ("+8", "-inf", "false", "3", "NA", "1"),
            ("009", "1e2", "True", None, " y", "2")]
    df = spark.createDataFrame(rows, "i string, f string, b string, m string, s string, u string")
    typed = apply_types(df)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == [
        "bigint", "double", "boolean", "double", "string", "decimal(20,0)"]
    assert typed.schema["u"].metadata == {"dtype": "uint64"}
    got = typed.collect()
    assert [r["i"] for r in got] == [7, 8, 9]
    assert [r["f"] for r in got] == [1.5, float("-inf"), 100.0]
    assert [r["b"] for r in got] == [True, False, True]
    assert [r["m"] for r in got] == [None, 3.0, None]
    assert [r["s"] for r in got] == ["x", None, " y"]
    assert infer_types(typed, None).collect()[5]["dtype"] == "uint64"


def test_object_with_booleans_types_as_boolean(spark):
    df = spark.createDataFrame([("True",), ("n/a",), ("false",)], "c string")
    row = infer_types(df).first()
    assert (row["dtype"], row["spark_type"]) == ("object", "BOOLEAN")
    assert [r[0] for r in apply_types(df).collect()] == [True, None, False]
