"""A running profile of the text export as lines arrive.

Labels can change late: one text cell turns an int64 column into object.
So each batch saves what every label needs, and labels are decided only when
the profile is read: additive evidence per column, and the batch's distinct
lines after missing tokens become null. Both are saved as one table, so they
always speak of the same lines. Reading the profile adds the evidence up, types the
lines by the current labels and counts the distinct typed rows among them,
so no line is ever typed by a stale label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.missing import null_if_missing_token
from tablescope.functions.naming import col
from tablescope.functions.sizing import kilobytes
from tablescope.operators.evidence import NUMERIC_LABELS, TEXT_COLUMN_SPEC, column_bytes, missing, text_evidence, text_label, text_spark_type
from tablescope.operators.grouped import canonical_text
from tablescope.operators.profile import string_array
from tablescope.session import new_output_path
from tablescope.streaming.readings import StreamPaths
from tablescope.streaming.runner import all_epochs, run_until_caught_up, stream_table, write_epoch

TABLE = "export_rows"


def running_export_profile(stream: DataFrame, paths: StreamPaths) -> None:
    """Saves each batch's evidence per column and distinct lines as lines arrive."""
    out = paths.result("profile")

    def write(batch: DataFrame, epoch: int) -> None:
        cells = batch.select(F.posexplode(F.array(*[col(c) for c in batch.columns])).alias("position", "cell"))
        evidence = cells.groupBy("position").agg(text_evidence(F.col("cell")).alias("e"))
        lines = batch.select(F.array(*[null_if_missing_token(col(c)) for c in batch.columns]).alias("fields"))
        write_epoch(evidence.unionByName(lines.distinct(), allowMissingColumns=True), out, epoch)

    run_until_caught_up(stream, paths.checkpoint("profile"), write, "append")


def export_profile_result(spark: SparkSession, paths: StreamPaths, names: list[str]) -> DataFrame:
    """The profile of every line that has arrived, by the labels of all of them."""
    saved = all_epochs(spark, paths.result("profile"))
    counts = saved.schema["e"].dataType.names
    ev = saved.where("position is not null").groupBy("position").agg(F.struct(*[F.sum(f"e.{c}").alias(c) for c in counts]).alias("e"))
    e = F.col("e")
    facts = sorted(
        ev.select(
            "position",
            e["rows"].alias("rows"),
            text_label(e).alias("dtype"),
            text_spark_type(e).alias("spark_type"),
            missing(e).alias("missing"),
            column_bytes(e, TEXT_COLUMN_SPEC).alias("bytes"),
        ).collect(),
        key=lambda r: r["position"],
    )
    rows = facts[0]["rows"] if facts else 0
    labels = string_array([f["dtype"] for f in facts])
    types = string_array([f["spark_type"] for f in facts])
    typed = F.transform("fields", lambda v, i: canonical_text(v, labels[i], types[i]))
    distinct = saved.where("fields is not null").select(typed.alias("t")).groupBy("t").agg(F.lit(1).alias("one"))
    total = distinct.agg(F.count(F.lit(1)).alias("distinct"))
    name_array = string_array(names)
    return total.select(
        F.lit(rows).cast("long").alias("rows"),
        F.lit(len(names)).cast("long").alias("columns"),
        (F.lit(rows) - F.col("distinct")).cast("long").alias("duplicates"),
        kilobytes(F.lit(sum(f["bytes"] for f in facts))).alias("memory_usage_kb"),
        string_array([n for n, f in zip(names, facts) if f["dtype"] in NUMERIC_LABELS]).alias("numeric"),
        string_array([n for n, f in zip(names, facts) if f["dtype"] not in NUMERIC_LABELS]).alias("categorical"),
        F.map_filter(
            F.map_from_arrays(name_array, F.array(*[F.lit(f["missing"]).cast("long") for f in facts])),
            lambda k, v: v > 0,
        ).alias("missing_values"),
        F.map_from_arrays(name_array, labels).alias("data_types"),
    )


def stream_profile_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths(new_output_path(spark, "stream_export_profile"))
    stream = stream_table(spark, folder, TABLE)
    running_export_profile(stream, paths)
    return export_profile_result(spark, paths, stream.columns)
