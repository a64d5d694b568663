"""Profiling uploads as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators.approx import SKETCH_LG_K, approx_distinct
from tablescope.plans.uploads import OUTCOME_COLUMNS, outcomes
from tablescope.session import new_output_path
from tablescope.sources.uploads import tokenize_uploads
from tablescope.streaming.readings import StreamPaths
from tablescope.streaming.runner import all_epochs, epoch_path, latest_epoch, run_until_caught_up, stream_table, write_epoch

TABLE = "upload_files"


def running_upload_profiles(stream: DataFrame, paths: StreamPaths) -> None:
    """Profiles each new file_id once as uploads arrive and appends its outcome.

    Streaming deduplication keeps every file_id seen (no watermark: a
    redelivery days later is still recognised). Each micro-batch tokenizes
    its new uploads into a records folder of that batch and writes their
    outcomes beside it; a batch that runs again after a restart writes a
    second, identical attempt, and readers take one per batch, so no outcome
    is lost or repeated.
    """
    spark = stream.sparkSession
    records_out, outcomes_out = paths.result("records"), paths.result("outcomes")

    def on_batch(batch: DataFrame, epoch: int) -> None:
        path = epoch_path(records_out, epoch)
        tokenize_uploads(batch).write.parquet(path)
        write_epoch(outcomes(spark.read.parquet(path)).select(*OUTCOME_COLUMNS), outcomes_out, epoch)

    run_until_caught_up(stream.dropDuplicates(["file_id"]), paths.checkpoint("uploads"), on_batch, "append")


def upload_profiles_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return all_epochs(spark, paths.result("outcomes")).select(*OUTCOME_COLUMNS)


def running_upload_estimates(stream: DataFrame, paths: StreamPaths, lg_k: int = SKETCH_LG_K) -> None:
    """Updates the upload count and HyperLogLog estimates of distinct file ids
    and filenames; the sketches are the only state. Names are counted by their
    hash, as a sketch of text passes over empty names."""
    estimates = stream.agg(
        F.count(F.lit(1)).alias("uploads"),
        approx_distinct(F.col("file_id"), lg_k).alias("distinct_files"),
        approx_distinct(F.when(F.col("filename").isNotNull(), F.xxhash64("filename")), lg_k).alias("distinct_filenames"),
    )
    out = paths.result("estimates")
    run_until_caught_up(estimates, paths.checkpoint("estimates"), lambda df, e: write_epoch(df, out, e), "complete")


def upload_estimates_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    latest = latest_epoch(spark, paths.result("estimates"))
    return latest.select(
        F.col("uploads").cast("long"),
        F.col("distinct_files").cast("double"),
        F.col("distinct_filenames").cast("double"),
    )


def profile_upload_stream(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths(new_output_path(spark, "stream_upload_profiles"))
    running_upload_profiles(stream_table(spark, folder, TABLE), paths)
    return upload_profiles_result(spark, paths)


def approx_profile_upload_stream(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths(new_output_path(spark, "stream_upload_estimates"))
    running_upload_estimates(stream_table(spark, folder, TABLE), paths)
    return upload_estimates_result(spark, paths)
