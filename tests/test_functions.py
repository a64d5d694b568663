import pytest
from pyspark.sql import functions as F

from tablescope.functions.naming import unique_header_names
from tablescope.functions.sizing import kilobytes, text_cell_bytes


@pytest.mark.parametrize(
    "names, expected",
    [
        (["a", "a", "", "A", "x.y"], ["a", "a.1", "Unnamed: 2", "A", "x.y"]),
        (["a", "a", "a.1"], ["a", "a.2", "a.1"]),
        (["a", "a", "a"], ["a", "a.1", "a.2"]),
        (["", ""], ["Unnamed: 0", "Unnamed: 1"]),
    ],
)
def test_unique_header_names(names, expected):
    assert unique_header_names(names) == expected


def test_text_cell_bytes(spark):
    # Byte sizes of ASCII, Latin-1, BMP and astral text.
    df = spark.createDataFrame([("ab",), ("éa",), ("中a",), ("😀a",)], "t string")
    got = [r[0] for r in df.select(text_cell_bytes(F.col("t"))).collect()]
    assert got == [51, 67, 70, 76]


@pytest.mark.parametrize("total, kb", [(128 - 132, 0.12), (384 - 132, 0.38), (792 - 132, 0.77), (0, 0.13), (1024 * 10 - 132, 10.0)])
def test_kilobytes_rounds_half_to_even(spark, total, kb):
    got = spark.range(1).select(kilobytes(F.lit(total))).first()[0]
    assert got == kb
