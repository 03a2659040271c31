"""Stream sources and restart-safe sinks.

A job handles each micro-batch as a static DataFrame and writes its rows under ``batch_id=<n>``. It
runs until all landed files are handled, or on a timed trigger until its query is stopped.

A micro-batch replayed after a failure writes a new ``attempt=<time>-<id>``
folder beside the old one instead of deleting anything; readers take the
newest committed attempt (one with a ``_SUCCESS`` marker) of each batch, so
the log stays idempotent.
"""

from __future__ import annotations

import time
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"
ATTEMPT_COL = "attempt"

#: Session setting for the most tasks that list the folders of a table.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of landed Parquet files with a declared schema.

    ``path`` may be a folder that receives new files, or a single file; a single
    file is read through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def finish(query: StreamingQuery) -> None:
    """Wait until a query has handled what has landed, and fail if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_batches(df: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
                  interval: str | None = None) -> StreamingQuery:
    """Start a query that runs ``handle(batch_df, batch_id)`` for every micro-batch.

    With an ``interval`` such as "10 seconds" it looks for new rows that often until it is stopped;
    without one it ends once it has handled what has landed.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def run_batches(df: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Run ``handle(batch_df, batch_id)`` for every micro-batch of what has landed."""
    finish(start_batches(df, checkpoint, handle))


def write_batch(batch: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch attempt under ``path/batch_id=<id>/attempt=<time>-<id>``."""
    attempt = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/{BATCH_COL}={batch_id}/{ATTEMPT_COL}={attempt}"
    writer = batch.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def _folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Folders directly under ``path`` whose names start with ``prefix``, in order of name."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(f.getPath().toString() for f in fs.listStatus(root)
                  if f.isDirectory() and f.getPath().getName().startswith(prefix))


def _committed_attempt(spark: SparkSession, batch_folder: str) -> list[str]:
    """The newest committed attempt of a batch, in a list; an empty one when there is none."""
    for attempt in reversed(_folders(spark, batch_folder, f"{ATTEMPT_COL}=")):
        if _is_file(spark, f"{attempt}/_SUCCESS"):
            return [attempt]
    return []


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that the optimizer knows to be empty, so that it leaves out joins with it."""
    return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]).limit(0)


def last_batch(spark: SparkSession, path: str) -> int:
    """The highest batch id under ``path``, -1 when none was written yet."""
    return max((int(folder.rsplit("=", 1)[1]) for folder in _folders(spark, path, f"{BATCH_COL}=")), default=-1)


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame | None:
    """One batch's newest committed attempt with its ``batch_id``, None when it has none."""
    attempt = _committed_attempt(spark, f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")
    return spark.read.schema(schema).parquet(*attempt).withColumn(BATCH_COL, F.lit(batch_id).cast("long")) if attempt else None


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every batch's newest committed attempt under ``path``, with ``batch_id`` (empty when none yet).

    Partitioned tables can have a folder for each of many thousand channels. Spark would list each in a
    task of its own, which takes far longer than the listing, so a few tasks for each core share them.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType()),
                                         T.StructField(ATTEMPT_COL, T.StringType())])
    paths = [attempt for folder in _folders(spark, path, f"{BATCH_COL}=") for attempt in _committed_attempt(spark, folder)]
    if not paths:
        return no_rows(spark, full).drop(ATTEMPT_COL)
    most = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(most), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.schema(full).option("basePath", path).parquet(*paths).drop(ATTEMPT_COL)
    finally:
        spark.conf.set(LISTING_TASKS, most)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The most recent row of each key in an update log (null keys compare equal)."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return log.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", BATCH_COL)
