"""CSV files and folders of any size, read by path.

A newline ends a record only outside quotes, which depends on every quote
before it in the file. A file is still read in parts by many tasks: a line
either leaves the reader inside or outside a quoted field, and which one is
known for both ways the line could have started. These short facts are chained
along the lines of each part, then along the parts of each file, and
only then are lines joined into records. No file has to fit in one task.

The rules are those of uploaded files: comma, header record, "" for a quote
inside a quoted field, text after a closing quote joins the field, a quote
elsewhere is literal, blank lines between records are skipped, CRLF ends a
line like LF, nothing is trimmed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.naming import unique_header_names
from tablescope.session import materialize, new_output_path

#: Facts about the headers of all files go to every task up to so many bytes in all.
BROADCAST_BYTES = 32 << 20

# Possessive repeats never give a quote back, so a field that is still open at
# the end of the text is told from a closed one.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_CLOSED_FIELD = rf'(?:"{_QUOTED}"[^,]*+|(?!")[^,]*+)'
_ENDS_OPEN = rf'(?:{_CLOSED_FIELD},)*+"{_QUOTED}\z'
_OPEN_FROM_OUTSIDE = rf"\A{_ENDS_OPEN}"
_OPEN_FROM_INSIDE = rf'\A(?:{_QUOTED}\z|{_QUOTED}"[^,]*+,{_ENDS_OPEN})'
_FIELD = rf',("{_QUOTED}"[^,]*+|"{_QUOTED}|(?!")[^,]*+)'


def _text_files(spark: SparkSession, path: str | list[str], glob: str | None) -> DataFrame:
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.format("text").load(path)


def list_files(spark: SparkSession, path: str | list[str], glob: str | None = None) -> DataFrame:
    """(filename) of the files at ``path``, empty ones included, which have no records.

    The names come from the listing that Spark's driver makes to plan any read.
    """
    names = _text_files(spark, path, glob).inputFiles()
    return spark.createDataFrame([(name,) for name in names], "filename string")


def _lines(spark: SparkSession, path: str | list[str], glob: str | None) -> DataFrame:
    """(filename, part, line_no, line, valid, filled, from_outside, from_inside): every
    line, whether it is UTF-8 and holds more than blanks, and whether a quote is
    open after it if none, or one, was open before it."""
    lines = _text_files(spark, path, glob).select(
        F.input_file_name().alias("filename"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line_no"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
        F.is_valid_utf8("value").alias("valid"),
    )
    quote = F.contains("line", F.lit('"'))
    return lines.select(
        "*",
        (~F.rlike("line", F.lit(r"\A[ \t]*\z"))).alias("filled"),
        (quote & F.rlike("line", F.lit(_OPEN_FROM_OUTSIDE))).alias("from_outside"),
        (~quote | F.rlike("line", F.lit(_OPEN_FROM_INSIDE))).alias("from_inside"),
    )


def _open_before(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Adds ``outside`` and ``inside``: whether a quote is open before each row, if
    none, or one, was open before the first row of its group.

    A row after which the state is the same either way settles it; since then,
    only rows that turn it over matter.
    """
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = (F.col("from_outside") & ~F.col("from_inside")).cast("long")
    settled = F.col("from_outside") == F.col("from_inside")
    counted = df.withColumn("_turns", F.coalesce(F.sum(turns).over(before), F.lit(0)))
    last = F.last(F.when(settled, F.struct("from_outside", "_turns")), ignorenulls=True).over(before)
    odd = (F.col("_turns") - F.coalesce("_last._turns", F.lit(0))) % 2 == 1
    start = F.col("_last.from_outside")
    return (
        counted.withColumn("_last", last)
        .withColumn("outside", F.coalesce(start, F.lit(False)) != odd)
        .withColumn("inside", F.coalesce(start, F.lit(True)) != odd)
        .drop("_turns", "_last")
    )


def _after(before: str) -> Column:
    return F.when(F.col(before), F.col("from_inside")).otherwise(F.col("from_outside"))


def _split_fields(record: Column) -> Column:
    """The fields of one record; an empty field is null unless it is quoted."""

    def unquoted(field: Column) -> Column:
        body = F.regexp_extract(field, rf'\A"({_QUOTED})', 1)
        rest = F.substring(field, F.length(body) + 3, F.length(field))
        text = F.concat(F.replace(body, F.lit('""'), F.lit('"')), rest)
        return F.when(F.startswith(field, F.lit('"')), text).when(field != "", field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1)), unquoted)


def parse_csv(spark: SparkSession, path: str | list[str], glob: str | None = None) -> DataFrame:
    """(filename, row_no, record, valid, open, fields, found_fields) of every record of the files at ``path``.

    ``row_no`` counts from 0, the header, in file order. ``valid`` is false for
    bytes that are not UTF-8; ``open`` is true for a last record whose quote is
    never closed. Such a quote takes in the rest of its file, so ``record`` is then the first
    line alone, and the file's length does not matter; it has no ``found_fields``. Files without a header record
    give no rows. The records are written once to the shared folder and read from there.
    """
    part = ["filename", "part"]
    lines = _open_before(_lines(spark, path, glob), part, "line_no")
    so_far = Window.partitionBy(*part).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    for start in ("outside", "inside"):
        begins = (~F.col(start) & F.col("filled")).cast("long")
        lines = lines.withColumn(f"records_{start}", F.sum(begins).over(so_far))

    # One short row per part of a file, chained to learn how each part starts.
    ends = F.struct(_after("outside").alias("from_outside"), _after("inside").alias("from_inside"), "records_outside", "records_inside")
    parts = lines.groupBy(*part).agg(F.max_by(ends, "line_no").alias("end")).select(*part, "end.*")
    parts = _open_before(parts, ["filename"], "part").withColumnRenamed("outside", "starts_open")
    count = F.when(F.col("starts_open"), F.col("records_inside")).otherwise(F.col("records_outside"))
    earlier = Window.partitionBy("filename").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum(count).over(earlier), F.lit(0)))
    last = F.max_by(F.when(_after("starts_open"), F.col("earlier") + count - 1), "part").over(Window.partitionBy("filename"))
    parts = parts.select(*part, "starts_open", "earlier", last.alias("open_row"))

    placed = lines.join(parts, part).select(
        *part,
        "line_no",
        "line",
        "valid",
        "filled",
        "from_outside",
        "from_inside",
        F.when(F.col("starts_open"), F.col("inside")).otherwise(F.col("outside")).alias("continues"),
        (F.col("earlier") + F.when(F.col("starts_open"), F.col("records_inside")).otherwise(F.col("records_outside")) - 1).alias("row_no"),
        "open_row",
    )
    gathered = ~F.col("continues") | ~F.col("row_no").eqNullSafe(F.col("open_row"))
    pieces = F.sort_array(F.collect_list(F.when(gathered, F.struct("part", "line_no", "line"))))
    records = (
        placed.where("continues or filled")
        .groupBy("filename", "row_no")
        .agg(
            F.array_join(F.transform(pieces, lambda p: p["line"]), "\n").alias("record"),
            F.every("valid").alias("valid"),
            F.max_by(_after("continues"), F.struct("part", "line_no")).alias("open"),
        )
    )
    out = new_output_path(spark, "csv_records")
    split = records.withColumn("fields", _split_fields(F.col("record")))
    split.withColumn("found_fields", F.when(~F.col("open"), F.size("fields"))).write.parquet(out)
    return spark.read.parquet(out)


@F.pandas_udf(T.ArrayType(T.StringType()))
def unique_names(headers: pd.Series) -> pd.Series:
    """The unique column names of header records, one record per file."""
    return headers.map(unique_header_names)


def file_headers(records: DataFrame) -> DataFrame:
    """(filename, open, expected_fields, names) of each file's header among ``records``
    of ``parse_csv``. The headers are few, so they are brought together and saved."""
    headers = records.where("row_no = 0").select("filename", "open", "fields").hint("rebalance")
    return materialize(headers.select("filename", "open", F.size("fields").alias("expected_fields"), unique_names("fields").alias("names")))


def _with_header_facts(data: DataFrame, facts: DataFrame, fields: int = 1) -> DataFrame:
    """``data`` with the ``facts`` about the header of each row's file: one saved row for a
    file, with about so many numbers. Records stay where they are, unless there are very many files."""
    size = facts.count() * (200 + 8 * fields)
    return data.join(facts.hint("broadcast" if size <= BROADCAST_BYTES else "merge"), "filename")


def scan_csv(
    spark: SparkSession, path: str | list[str], records: DataFrame | None = None, headers: DataFrame | None = None
) -> DataFrame:
    """Every data record of the CSV files at ``path`` as text columns with unique names.

    Cells go to their column by the header of their own file. Columns stand in
    the order of the first file's header, followed by those that only other files have;
    a cell that a record or a file lacks is null. Cells beyond the header are
    left out, and so is a last record whose quote is never closed;
    ``find_malformed_rows`` lists both kinds of records.

    ``records`` is ``parse_csv(spark, path)`` and ``headers`` is ``file_headers(records)``
    when the caller already has them.
    """
    records = parse_csv(spark, path) if records is None else records
    headers = (file_headers(records) if headers is None else headers).where("not open")
    found = headers.select("filename", F.posexplode("names").alias("position", "name"))
    first = found.groupBy("name").agg(F.min(F.struct("filename", "position")).alias("first"))
    columns = [r["name"] for r in first.orderBy("first").select("name").collect()]
    if not columns:
        raise ValueError(f"no header record in {path}")
    wanted = F.array(*[F.lit(c) for c in columns])
    places = headers.select("filename", F.transform(wanted, lambda c: F.array_position("names", c).cast("int")).alias("places"))
    # Place 0 means that the file lacks the column; get() gives null for -1.
    data = _with_header_facts(records.where("row_no > 0 and not open"), places, len(columns))
    return data.select(*[F.get("fields", F.col("places")[i] - 1).alias(c) for i, c in enumerate(columns)])


def find_malformed_rows(
    spark: SparkSession, path: str | list[str], records: DataFrame | None = None, headers: DataFrame | None = None
) -> DataFrame:
    """(filename, row_no, record, expected_fields, found_fields): data records with
    more fields than the header of their file, and last records whose quote is
    never closed, with their first line and no number of fields.

    Only records with more fields than the narrowest header are compared with their own. The
    saved records are filtered by that number as they are read, so parts of
    them without such a record are passed over.

    ``records`` is ``parse_csv(spark, path)`` and ``headers`` is ``file_headers(records)``
    when the caller already has them."""
    records = parse_csv(spark, path) if records is None else records
    widths = (file_headers(records) if headers is None else headers).select("filename", "expected_fields")
    narrowest = widths.agg(F.min("expected_fields")).first()[0]
    data = records.where("row_no > 0").where(F.col("open") | (F.col("found_fields") > F.lit(narrowest)))
    return _with_header_facts(data, widths).where("open or found_fields > expected_fields").select("filename", "row_no", "record", "expected_fields", "found_fields")


def write_csv_folder(df: DataFrame, path: str, split_by: str | None = None) -> None:
    """Writes ``df`` as CSV with a header, quoting where needed, text untrimmed and
    nulls as empty fields; one sub-folder per value of ``split_by``.

    Rows of one value are brought together first, so there are few small files,
    and a value holding a large share of the rows is split over many tasks.
    """
    out = df
    if split_by:
        out = df.withColumn("__part", F.col(split_by)).hint("rebalance", "__part")
    writer = (
        out.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if split_by:
        writer = writer.partitionBy("__part")
    writer.csv(path)
