"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans joins at
# run time (broadcasting a side only when its measured size is small) and
# splits skewed partitions; the Arrow byte cap bounds the batches that carry
# raw upload bytes into Python.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tablescope", driver_memory: str = "8g"
) -> SparkSession:
    """A session with the recommended settings, for local runs and tests.

    In local mode every task runs in the driver's JVM, so ``driver_memory``
    is the memory of the whole run.
    """
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. When it
    is unset in a local session a fresh local folder is made and kept for the session; on a
    cluster that is an error, as other machines could not read such a folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not folder and context is not None:
        folder = context.getCheckpointDir()
    if not folder:
        if context is None or not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tablescope-")
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions that have none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def new_output_path(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this run, under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the shared folder (a reliable
    checkpoint), for small intermediate tables that several later steps
    read: the later steps read the saved copy instead of recomputing it."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
