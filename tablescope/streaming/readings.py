"""Running telemetry profiles over a stream of readings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.missing import is_missing_typed
from tablescope.functions.naming import col
from tablescope.operators.duplicates import equality_keys
from tablescope.plans.readings import EQUALITY_FORM_SQL
from tablescope.session import new_output_path
from tablescope.streaming.runner import latest_epoch, run_until_caught_up, stream_table, write_epoch

TABLE = "readings"


@dataclass(frozen=True)
class StreamPaths:
    """Checkpoint and result folders of one stream job; reuse them to restart."""

    root: str

    def checkpoint(self, part: str) -> str:
        return f"{self.root}/checkpoints/{part}"

    def result(self, part: str) -> str:
        return f"{self.root}/results/{part}"


def _complete(stream: DataFrame, paths: StreamPaths, part: str) -> None:
    out = paths.result(part)
    run_until_caught_up(stream, paths.checkpoint(part), lambda df, epoch: write_epoch(df, out, epoch), "complete")


def running_missing_counts(stream: DataFrame, paths: StreamPaths) -> None:
    """Updates per-column missing counts (null, or NaN in float columns) as rows arrive."""
    fields = stream.schema.fields
    counts = stream.agg(
        *[F.count_if(is_missing_typed(col(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    )
    _complete(counts, paths, "missing")


def missing_counts_result(spark: SparkSession, paths: StreamPaths, names: list[str]) -> DataFrame:
    counts = latest_epoch(spark, paths.result("missing"))
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(n).alias("column_name"), F.col(f"m{i}").cast("long").alias("missing"))
            for i, n in enumerate(names)
        ]
    )
    return counts.select(F.inline(rows))


def running_duplicate_count(stream: DataFrame, paths: StreamPaths) -> None:
    """Updates the row count and the number of repeats as rows arrive.

    A row is a repeat when any earlier row equals it, however long ago, so
    the state keeps a count for each distinct row, by the equality form of every
    column. Both figures come from that one state and so always agree.
    """
    keys = equality_keys(stream)
    copies = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    out = paths.result("duplicates")

    def write(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.agg(*_rows_and_duplicates()), out, epoch)

    run_until_caught_up(copies, paths.checkpoint("duplicates"), write, "complete")


def _rows_and_duplicates() -> list[Column]:
    """Rows, and rows equal to an earlier one, from the copies of each distinct row."""
    zero = F.lit(0).cast("long")
    return [
        F.coalesce(F.sum("copies"), zero).alias("rows"),
        F.coalesce(F.sum(F.col("copies") - 1), zero).alias("duplicates"),
    ]


def duplicate_count_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest_epoch(spark, paths.result("duplicates"))


def running_hourly_shape(stream: DataFrame, paths: StreamPaths, time_column: str = "taken_at") -> None:
    """Updates, per event-time hour, rows, repeats and missing temperatures.

    Late rows count in their own hour whenever they arrive: without a
    watermark no hour is ever closed.
    """
    hour = F.window(col(time_column), "1 hour").start.alias("window_start")
    temperature = is_missing_typed(col("temperature"), stream.schema["temperature"].dataType)
    copies = stream.groupBy(hour, *equality_keys(stream)).agg(
        F.count(F.lit(1)).alias("copies"), F.count_if(temperature).alias("missing")
    )
    out = paths.result("hourly")

    def write(batch: DataFrame, epoch: int) -> None:
        shape = batch.groupBy("window_start").agg(*_rows_and_duplicates(), F.sum("missing").alias("missing_temperature"))
        write_epoch(shape, out, epoch)

    run_until_caught_up(copies, paths.checkpoint("hourly"), write, "complete")


def hourly_shape_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest_epoch(spark, paths.result("hourly"))


def stream_missing_counts_readings(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths(new_output_path(spark, "stream_missing_counts"))
    stream = stream_table(spark, folder, TABLE)
    running_missing_counts(stream, paths)
    return missing_counts_result(spark, paths, stream.columns)


def stream_duplicate_count_readings(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths(new_output_path(spark, "stream_duplicate_count"))
    running_duplicate_count(stream_table(spark, folder, TABLE), paths)
    return duplicate_count_result(spark, paths)


def stream_hourly_shape_readings(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths(new_output_path(spark, "stream_hourly_shape"))
    running_hourly_shape(stream_table(spark, folder, TABLE), paths)
    return hourly_shape_result(spark, paths)


# Reference SQL for the final hourly result, keyed by the hour's start in
# seconds since the epoch (UTC), so that no time zone enters the comparison.
HOURLY_SHAPE_SQL = f"""WITH t AS (SELECT to_timestamp(floor(epoch(taken_at) / 3600) * 3600) AS h, * FROM {TABLE}),
groups AS (SELECT *, count(*) AS n FROM (SELECT h, {EQUALITY_FORM_SQL} FROM t) GROUP BY ALL),
shape AS (SELECT h, sum(n) AS rows, sum(n - 1) AS duplicates FROM groups GROUP BY h),
missing AS (SELECT h, count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS m FROM t GROUP BY h)
SELECT CAST(epoch(shape.h) AS BIGINT) AS hour_start_seconds, CAST(rows AS BIGINT) AS rows,
  CAST(duplicates AS BIGINT) AS duplicates, CAST(m AS BIGINT) AS missing_temperature
FROM shape JOIN missing ON shape.h = missing.h"""
