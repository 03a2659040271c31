"""Streaming jobs over landed live-chat items: uniform records, live scoring, live totals.

Each micro-batch is handled as a static DataFrame:

1. keep YouTube items of every type and TikTok comments;
2. keep each item's earliest copy in the batch (earliest ``received_at``, then
   smallest message, nulls last);
3. drop items whose published copy (from an earlier batch) is at least as
   early; a copy that is earlier than the published one is published as a
   correction. All earlier output is consulted, as a copy can come at any time;
4. write the batch's output under ``batch_id=<n>`` (a replay writes a new
   attempt that readers use instead), so a restart adds no duplicates.

The current records are the earliest published copy of each item.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hatelens.functions import labels as L
from hatelens.labels import LEVEL_NAMES, TARGETS
from hatelens.models.level_heads import score_levels
from hatelens.session import work_dir
from hatelens.sources import tables
from hatelens.streaming import core

#: Adds ``levels`` to rows by the text in ``content``.
Scorer = Callable[[DataFrame], DataFrame]

KEYS = ["platform", "item_id"]
RECORD_COLUMNS = ["platform", "channel", "item_id", "event_time", "user_id", "username", "message"]


def chat_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed chat items as a stream (``hatelens.stream.maxFilesPerTrigger`` sets the batch size)."""
    if max_files_per_trigger is None:
        configured = spark.conf.get("hatelens.stream.maxFilesPerTrigger", None)
        max_files_per_trigger = int(configured) if configured else None
    return core.stream_parquet(spark, tables.table_path(data_dir, "chat_items"), tables.CHAT_ITEMS_SCHEMA,
                               max_files_per_trigger)


def chat_records(items: DataFrame) -> DataFrame:
    """Uniform chat records (plus ``received_at``) from both platforms' items."""
    kept = items.filter((F.col("platform") == "youtube")
                        | ((F.col("platform") == "tiktok") & (F.col("event_type") == "comment")))
    return kept.select(
        "platform", "channel", "item_id",
        F.coalesce(F.timestamp_millis("timestamp_ms"), F.col("received_at")).alias("event_time"),
        F.col("author.id").alias("user_id"), F.col("author.name").alias("username"), "message", "received_at")


def earliest_copies(records: DataFrame) -> DataFrame:
    """One row per (platform, item_id): the earliest received copy, then smallest message, nulls last."""
    w = Window.partitionBy(*KEYS).orderBy(F.col("received_at").asc(), F.col("message").asc_nulls_last())
    return records.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def _copy_order(received_at: F.Column, message: F.Column) -> F.Column:
    """A sortable key: earlier receive time first, then smaller message, null messages last."""
    return F.struct(received_at.alias("r"), message.isNull().alias("n"), message.alias("m"))


def unpublished(spark: SparkSession, rows: DataFrame, out: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows whose item has no published copy that is at least as early.

    Adds ``first_copy``: true when no copy of the item was published before.
    """
    rows = rows.withColumn("received_date", F.to_date("received_at"))
    prior = core.read_batches(spark, out, schema)
    seen = (prior.filter(F.col(core.BATCH_COL) < batch_id).join(rows.select(*KEYS), KEYS, "left_semi")
            .groupBy(*KEYS).agg(F.min(_copy_order(F.col("received_at"), F.col("message"))).alias("_published")))
    joined = rows.join(seen, KEYS, "left")
    keep = F.col("_published").isNull() | (_copy_order(F.col("received_at"), F.col("message")) < F.col("_published"))
    return joined.filter(keep).withColumn("first_copy", F.col("_published").isNull()).drop("_published")


def current_records(published: DataFrame) -> DataFrame:
    """The earliest published copy of each item."""
    return earliest_copies(published)


def _stored_schema(extra: list[T.StructField]) -> T.StructType:
    base = [T.StructField("platform", T.StringType()), T.StructField("channel", T.StringType()),
            T.StructField("item_id", T.StringType()), T.StructField("event_time", T.TimestampType()),
            T.StructField("user_id", T.StringType()), T.StructField("username", T.StringType()),
            T.StructField("message", T.StringType()), T.StructField("received_at", T.TimestampType())]
    return T.StructType(base + extra + [T.StructField("received_date", T.DateType())])


RECORDS_SCHEMA = _stored_schema([])
SCORED_SCHEMA = _stored_schema([T.StructField("labels", T.ArrayType(T.StringType())),
                                T.StructField("predict_seconds", T.DoubleType())])
TOTALS_SCHEMA = T.StructType([T.StructField("channel", T.StringType()), T.StructField("target", T.StringType()),
                              T.StructField("level", T.StringType()), T.StructField("total", T.LongType())])


def _base(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return (out_dir or work_dir(spark, job)).rstrip("/")


def _new_items(spark: SparkSession, batch: DataFrame, out: str, schema: T.StructType, batch_id: int) -> DataFrame:
    return unpublished(spark, earliest_copies(chat_records(batch)), out, schema, batch_id)


def ingest_chat_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed chat items of both platforms as uniform chat records, one per item."""
    base = _base(spark, "ingest_chat_items", out_dir)
    out = f"{base}/records"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _new_items(spark, batch, out, RECORDS_SCHEMA, batch_id)
        core.write_batch(rows.select(*[f.name for f in RECORDS_SCHEMA.fields]), out, batch_id, ["received_date"])

    core.run_batches(chat_stream(spark, data_dir), f"{base}/checkpoint", handle)
    return current_records(core.read_batches(spark, out, RECORDS_SCHEMA)).select(*RECORD_COLUMNS)


def score_records(score: Scorer, rows: DataFrame) -> DataFrame:
    """Attach rendered labels (null for a null message) and per-row scoring seconds.

    The batch is scored and materialized once; its wall time divided by its
    rows is the time attributed to each row.
    """
    rows = rows.persist()
    n = rows.count()
    start = time.perf_counter()
    scored = score(rows.withColumn("content", F.coalesce("message", F.lit("")))).persist()
    scored.count()
    seconds = (time.perf_counter() - start) / max(n, 1)
    rows.unpersist()
    return scored.select(
        *[f.name for f in RECORDS_SCHEMA.fields], "first_copy", "levels",
        F.when(F.col("message").isNotNull(), L.render_labels(F.col("levels"))).alias("labels"),
        F.lit(seconds).alias("predict_seconds"))


def _labels_of_published(published: DataFrame) -> DataFrame:
    """``channel, target, level`` of published records' rendered labels."""
    return (published.select("channel", F.explode_outer("labels").alias("label")).filter(F.col("label").isNotNull())
            .select("channel", F.split_part("label", F.lit("#"), F.lit(1)).alias("target"),
                    F.split_part("label", F.lit("#"), F.lit(2)).alias("level")))


def label_rows(scored: DataFrame) -> DataFrame:
    """``channel, target, level`` for each target scored 1-3 on a non-null message."""
    names = F.array(*[F.lit(t) for t in TARGETS])
    level_names = F.array(*[F.lit(n) for n in LEVEL_NAMES])
    per_target = F.transform(F.col("levels"), lambda lv, i: F.struct(
        F.element_at(names, i + 1).alias("target"), lv.alias("lv")))
    return (scored.filter(F.col("message").isNotNull())
            .select("channel", F.inline(per_target))
            .filter(F.col("lv").between(1, len(LEVEL_NAMES)))
            .select("channel", "target", F.element_at(level_names, F.col("lv")).alias("level")))


def _run_scoring(spark: SparkSession, data_dir: str, base: str, score: Scorer, with_totals: bool) -> None:
    out = f"{base}/scored"
    totals = f"{base}/totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _new_items(spark, batch, out, SCORED_SCHEMA, batch_id)
        scored = score_records(score, rows)
        core.write_batch(scored.select(*[f.name for f in SCORED_SCHEMA.fields]), out, batch_id, ["received_date"])
        if with_totals:
            previous = core.read_batches(spark, totals, TOTALS_SCHEMA).filter(F.col(core.BATCH_COL) < batch_id)
            last = previous.agg(F.max(core.BATCH_COL)).first()[0]
            carried = (previous.filter(F.col(core.BATCH_COL) == last).drop(core.BATCH_COL) if last is not None
                       else spark.createDataFrame([], TOTALS_SCHEMA))
            added = label_rows(scored).withColumn("n", F.lit(1))
            # A correction replaces a copy counted before: take that copy's labels back out.
            corrected = scored.filter(~F.col("first_copy")).select(*KEYS)
            replaced = current_records(
                core.read_batches(spark, out, SCORED_SCHEMA).filter(F.col(core.BATCH_COL) < batch_id)
                .join(corrected, KEYS, "left_semi"))
            removed = _labels_of_published(replaced).withColumn("n", F.lit(-1))
            fresh = (added.unionByName(removed).groupBy("channel", "target", "level")
                     .agg(F.sum("n").alias("total")))
            running = (carried.unionByName(fresh).groupBy("channel", "target", "level")
                       .agg(F.sum("total").cast("long").alias("total")).filter(F.col("total") > 0))
            core.write_batch(running, totals, batch_id)
        scored.unpersist()

    core.run_batches(chat_stream(spark, data_dir), f"{base}/checkpoint", handle)


def _scorer(spark: SparkSession, data_dir: str, model: PipelineModel | None) -> Scorer:
    if model is None:
        from hatelens.plans.models import level_heads_model
        model = level_heads_model(spark, data_dir)
    return lambda rows: score_levels(model, rows)


def score_chat_stream(spark: SparkSession, data_dir: str, model: PipelineModel | None = None,
                      out_dir: str | None = None, score: Scorer | None = None) -> DataFrame:
    """Score chat records as they arrive and publish them with labels and scoring seconds.

    A ``score`` of the caller's own, such as ``models.own_model.own_scorer`` makes, takes the place of the model.
    """
    base = _base(spark, "score_chat_stream", out_dir)
    _run_scoring(spark, data_dir, base, score or _scorer(spark, data_dir, model), with_totals=False)
    return current_records(core.read_batches(spark, f"{base}/scored", SCORED_SCHEMA)).select(
        *RECORD_COLUMNS, "labels", "predict_seconds")


def live_label_totals_from_chat(spark: SparkSession, data_dir: str, model: PipelineModel | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """Score landed live chat and keep running label totals per channel, target and level."""
    base = _base(spark, "live_label_totals_from_chat", out_dir)
    _run_scoring(spark, data_dir, base, _scorer(spark, data_dir, model), with_totals=True)
    log = core.read_batches(spark, f"{base}/totals", TOTALS_SCHEMA)
    last = log.agg(F.max(core.BATCH_COL)).first()[0]
    if last is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return log.filter(F.col(core.BATCH_COL) == last).drop(core.BATCH_COL)


# Reference SQL (DuckDB) for the uniform chat records.
INGEST_CHAT_ITEMS_SQL = """
WITH k AS (
  SELECT platform, channel, item_id,
         coalesce(make_timestamp(timestamp_ms * 1000), received_at) AS event_time,
         author.id AS user_id, author.name AS username, message, received_at
  FROM chat_items WHERE platform = 'youtube' OR (platform = 'tiktok' AND event_type = 'comment')),
r AS (SELECT *, row_number() OVER (PARTITION BY platform, item_id ORDER BY received_at, message NULLS LAST) AS rn FROM k)
SELECT platform, channel, item_id, event_time, user_id, username, message FROM r WHERE rn = 1
"""
