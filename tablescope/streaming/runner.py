"""Reading tables as streams and running stream jobs to completion."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "epoch"
ATTEMPT = "attempt"


#: Files that one micro-batch takes at most, so that a long backlog comes in parts.
FILES_PER_BATCH = 1_000


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, one file or a folder of them, or
    parts named ``<name>*.parquet``, as a stream."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def epoch_path(out: str, epoch: int) -> str:
    """A new folder for one attempt at one micro-batch's result.

    A micro-batch that runs again after a restart writes a second attempt
    beside the first instead of replacing it; attempts of one batch hold the
    same rows, and readers take one committed attempt per batch.
    """
    return f"{out}/{EPOCH}={epoch}/{ATTEMPT}=a{uuid.uuid4().hex}"


def write_epoch(batch: DataFrame, out: str, epoch: int) -> None:
    """Writes one micro-batch result into a new attempt folder, and then a row
    that says the attempt is complete."""
    path = epoch_path(out, epoch)
    batch.write.parquet(path)
    done = batch.sparkSession.createDataFrame([(epoch, path.rpartition("=")[2])], f"{EPOCH} int, {ATTEMPT} string")
    done.coalesce(1).write.mode("append").parquet(_committed(out))


def _committed(out: str) -> str:
    """Where the completed attempts at the results in ``out`` are listed."""
    return f"{out.rstrip('/')}-committed"


def _one_attempt_per_epoch(spark: SparkSession, out: str) -> DataFrame:
    df = spark.read.parquet(out)
    chosen = spark.read.parquet(_committed(out)).groupBy(F.col(EPOCH).alias("__e")).agg(F.max(ATTEMPT).alias("__a"))
    kept = df.join(chosen, (F.col(EPOCH) == F.col("__e")) & (F.col(ATTEMPT) == F.col("__a")), "inner")
    return kept.drop("__e", "__a", ATTEMPT)


def run_until_caught_up(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None], mode: str) -> None:
    """Processes everything the source holds now, then stops.

    Restarting with the same checkpoint resumes after the last committed
    micro-batch.
    """
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def last_epoch(spark: SparkSession, out: str) -> int | None:
    """The number of the last completed micro-batch in ``out``, None before the first."""
    try:
        completed = spark.read.schema(f"{EPOCH} int, {ATTEMPT} string").parquet(_committed(out))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return completed.agg(F.max(EPOCH)).first()[0]


def latest_epoch(spark: SparkSession, out: str) -> DataFrame:
    """The result written by the last micro-batch (for jobs that rewrite their
    whole result every batch)."""
    df = _one_attempt_per_epoch(spark, out)
    last = df.agg(F.max(EPOCH).alias("__last"))
    return df.join(last, df[EPOCH] == last["__last"], "inner").drop(EPOCH, "__last")


def all_epochs(spark: SparkSession, out: str) -> DataFrame:
    """Everything appended by every micro-batch, one attempt per batch."""
    return _one_attempt_per_epoch(spark, out).drop(EPOCH)
