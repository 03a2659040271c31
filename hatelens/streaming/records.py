"""Streaming jobs over topic records: relay, archive, routing and running totals.

Every job reads topic records as a stream and handles each record identity (topic, partition,
offset) once, however often and late it lands. What has landed is remembered as ranges of offsets.

Each job comes in two forms. A function such as ``running_label_totals`` runs over the landed table
until nothing is left and returns the result; started again with the same folder it continues without
counting or writing anything twice. A function such as ``label_totals_job`` returns a ``RecordJob``,
which runs on any source of landed records, on a timed trigger if wanted, and hands the rows that each
micro-batch changed to a destination of the caller's.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hatelens.labels import LEVEL_NAMES, TARGETS
from hatelens.plans.records import RECORDS_CTE, malformed_records, record_json
from hatelens.session import work_dir
from hatelens.sources import records as R
from hatelens.sources import tables
from hatelens.sources.sinks import write_parquet
from hatelens.streaming import core
from hatelens.streaming.state import KeyedLog, LandedOffsets

#: Takes the rows that a micro-batch changed, and its number. A batch that is replayed after a failure is handed over again.
Publish = Callable[[DataFrame, int], None]

PROGRESS = "started_at timestamp, input_rows bigint, duration_ms bigint, state_rows bigint"


def raw_topic_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic records as a stream, copies included.

    ``max_files_per_trigger`` defaults to the session setting
    ``hatelens.stream.maxFilesPerTrigger`` when that is set.
    """
    if max_files_per_trigger is None:
        configured = spark.conf.get("hatelens.stream.maxFilesPerTrigger", None)
        max_files_per_trigger = int(configured) if configured else None
    return core.stream_parquet(spark, tables.table_path(data_dir, "topic_records"), tables.TOPIC_RECORDS_SCHEMA,
                               max_files_per_trigger)


@dataclass(frozen=True)
class RecordJob:
    """What a job does with the new records of each micro-batch, and its result so far.

    ``base`` is the job's own folder. A job that is started again with it continues there.

    A job that uses the records several times gives ``stored``: what it makes of the distinct records of
    a micro-batch is stored until the batch is done, so that the source is read once.
    """

    spark: SparkSession
    base: str
    handle: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    stored: Callable[[DataFrame], DataFrame] | None = None

    def landed(self) -> LandedOffsets:
        return LandedOffsets(self.spark, f"{self.base}/offsets")

    def start(self, records: DataFrame, interval: str | None = None, log_progress: bool = False) -> StreamingQuery:
        """Run on a stream of landed records (topic, partition, offset, broker_time, value).

        With an ``interval`` such as "10 seconds" the query looks for new records that often until it
        is stopped; without one it ends by itself. For ``log_progress`` see ``progress``.
        """
        landed = self.landed()

        def run(batch: DataFrame, batch_id: int) -> None:
            started, clock = datetime.now(timezone.utc), time.perf_counter()
            records = self.stored(R.distinct_records(batch, counted=True)).persist() if self.stored else batch
            self.handle(landed.unseen(records, batch_id), batch_id)
            landed.add(records, batch_id)
            if self.stored:
                records.unpersist()
            if log_progress:
                rows, state = batch.count(), landed.ranges().count() + self.result().count()
                row = (started, rows, round(1000 * (time.perf_counter() - clock)), state)
                core.write_batch(self.spark.createDataFrame([row], PROGRESS), f"{self.base}/progress", batch_id)

        return core.start_batches(records, f"{self.base}/checkpoint", run, interval)

    def finish(self, data_dir: str, log_progress: bool = False) -> DataFrame:
        """Handle all that has landed in the table of ``data_dir`` and return the result."""
        core.finish(self.start(raw_topic_stream(self.spark, data_dir), log_progress=log_progress))
        return self.result()

    def progress(self) -> DataFrame:
        """One row for each micro-batch so far that read records, if the job was told to log them.

        input_rows counts copies and undecodable records too; state_rows are the ranges of offsets
        and the rows of the result that the job keeps.
        """
        log = core.read_batches(self.spark, f"{self.base}/progress", T.StructType.fromDDL(PROGRESS))
        return log.where("input_rows > 0").select(core.BATCH_COL, "started_at", "input_rows", "duration_ms", "state_rows")


def _base(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return (out_dir or work_dir(spark, job)).rstrip("/")


def stream_progress_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How each micro-batch of the running label totals went: its start, input, running time and the state after it."""
    job = label_totals_job(spark, _base(spark, "stream_progress_log", out_dir))
    job.finish(data_dir, log_progress=True)
    return job.progress()


def landed_offset_ranges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stretches of every topic and partition that landed without a gap, with the offsets missing before each.

    Undecodable records count too. The ranges are updated after every micro-batch.
    """
    job = RecordJob(spark, _base(spark, "landed_offset_ranges", out_dir), lambda records, batch_id: None, lambda: None)
    job.finish(data_dir)
    before = F.lag("last_offset").over(Window.partitionBy("topic", "partition").orderBy("first_offset"))
    return job.landed().ranges().select(
        "topic", "partition", "first_offset", "last_offset", (F.col("first_offset") - before - 1).alias("missing_before"),
        (F.col("landed") - (F.col("last_offset") - F.col("first_offset") + 1)).alias("extra_copies"),
        "first_broker_time", "last_broker_time")


def known_labels(records: DataFrame) -> DataFrame:
    """One row per known label occurrence: ``channel, target, level``."""
    return (records.select("channel", F.explode_outer(R.record_labels(F.col("predict"))).alias("l"))
            .filter(F.col("l").isNotNull())
            .select("channel", F.col("l.target").alias("target"), F.col("l.level").alias("level")))


def totals_job(spark: SparkSession, base: str, keys: str, sums: str, counted: Callable[[DataFrame], DataFrame],
               publish: Publish | None = None) -> RecordJob:
    """Running totals: ``counted`` gives those of a batch's decoded records, by ``keys`` that may be null."""
    key_names, sum_names = (T.StructType.fromDDL(ddl).names for ddl in (keys, sums))
    log = KeyedLog(spark, f"{base}/totals", f"{keys}, {sums}", key_names)
    same = reduce(lambda a, b: a & b, (F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in key_names))

    def handle(records: DataFrame, batch_id: int) -> None:
        # Written rather than cached: plans over cached tables still spell out how they were made.
        new = write_parquet(counted(R.decode_records(records)), work_dir(spark, "new_totals"))
        old = log.current(batch_id).alias("old").join(new.alias("new"), same, "left_semi")
        changed = log.write(new.unionByName(old).groupBy(*key_names).agg(*[F.sum(name).alias(name) for name in sum_names]), batch_id)
        if publish:
            publish(changed, batch_id)

    return RecordJob(spark, base, handle, log.current)


def label_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running count of every predicted label string (unknown and empty strings included)."""
    def counted(records: DataFrame) -> DataFrame:
        labels = records.select(F.posexplode_outer("predict").alias("pos", "label")).filter(F.col("pos").isNotNull())
        return labels.groupBy("label").agg(F.count(F.lit(1)).alias("count"))

    return totals_job(spark, _base(spark, "label_counts", out_dir), "label string", "count bigint", counted).finish(data_dir)


def label_totals_job(spark: SparkSession, out_dir: str, publish: Publish | None = None) -> RecordJob:
    """Running totals of known labels by target and level, with sums over each and over both (null keys)."""
    return totals_job(spark, out_dir.rstrip("/"), "target string, level string", "total bigint", lambda records: known_labels(
        records).cube("target", "level").agg(F.count(F.lit(1)).alias("total")), publish)


def running_label_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running totals of known labels per (target, level), per target, per level and overall.

    At most 24 totals are kept however long the stream runs. The grand total is always present,
    as 0 before any known label.
    """
    totals = label_totals_job(spark, _base(spark, "running_label_totals", out_dir)).finish(data_dir)
    zero = spark.createDataFrame([(None, None, 0)], "target string, level string, total bigint")
    present = totals.filter(F.col("target").isNull() & F.col("level").isNull()).select(
        F.col("target").alias("t"), F.col("level").alias("l"))
    grand = zero.join(present, zero["target"].eqNullSafe(present["t"]) & zero["level"].eqNullSafe(present["l"]),
                      "left_anti")
    return totals.unionByName(grand)


def _domain(spark: SparkSession, name: str, values: list[str]) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def level_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Known labels per level (clean, offensive, hate) over all targets; three rows, zeros included."""
    totals = running_label_totals(spark, data_dir, out_dir or work_dir(spark, "level_totals"))
    per_level = totals.filter(F.col("target").isNull() & F.col("level").isNotNull()).select("level", "total")
    return (_domain(spark, "level", LEVEL_NAMES).join(per_level, "level", "left")
            .select("level", F.coalesce("total", F.lit(0)).cast("long").alias("total")))


def clean_total(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Known labels of level clean over all targets; one row."""
    return level_totals(spark, data_dir, out_dir or work_dir(spark, "clean_total")).filter(F.col("level") == "clean")


def target_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Known labels per target over all three levels; five rows, zeros included."""
    totals = running_label_totals(spark, data_dir, out_dir or work_dir(spark, "target_totals"))
    per_target = totals.filter(F.col("target").isNotNull() & F.col("level").isNull()).select("target", "total")
    return (_domain(spark, "target", TARGETS).join(per_target, "target", "left")
            .select("target", F.coalesce("total", F.lit(0)).cast("long").alias("total")))


def channel_label_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running known-label totals per channel, target and level."""
    return totals_job(spark, _base(spark, "channel_label_totals", out_dir), "channel string, target string, level string",
                      "total bigint", lambda records: known_labels(records).groupBy("channel", "target", "level").agg(
                          F.count(F.lit(1)).alias("total"))).finish(data_dir)


def channel_minute_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per channel and event-time minute: records, records flagged offensive or hate, and hate records.

    A record counts in its own minute however late it lands, and a record with a wrong clock
    changes no other minute.
    """
    def counted(records: DataFrame) -> DataFrame:
        levels = F.transform(R.record_labels(F.col("predict")), lambda x: x["level"])
        return (records.filter(F.col("event_time").isNotNull())
                .select("channel", "event_time", F.exists(levels, lambda lv: lv.isin("offensive", "hate")).alias("f"),
                        F.array_contains(levels, "hate").alias("h"))
                .groupBy("channel", F.window("event_time", "1 minute").alias("w"))
                .agg(F.count(F.lit(1)).alias("records"), F.count_if("f").alias("flagged"), F.count_if("h").alias("hate"))
                .select("channel", F.col("w.start").alias("minute"), "records", "flagged", "hate"))

    return totals_job(spark, _base(spark, "channel_minute_totals", out_dir), "channel string, minute timestamp",
                      "records bigint, flagged bigint, hate bigint", counted).finish(data_dir)


def windowed_channel_hate_rate(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               window: str = "5 minutes") -> DataFrame:
    """Per channel and event-time window: records, records with a known hate label, and their share.

    Late records count in their own window. Results are updated after every micro-batch.
    """
    def counted(records: DataFrame) -> DataFrame:
        levels = F.transform(R.record_labels(F.col("predict")), lambda x: x["level"])
        return (records.filter(F.col("event_time").isNotNull())
                .select("channel", "event_time", F.array_contains(levels, "hate").alias("h"))
                .groupBy("channel", F.window("event_time", window).alias("w"))
                .agg(F.count(F.lit(1)).alias("records"), F.count_if("h").alias("hate_records"))
                .select("channel", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "records", "hate_records"))

    result = totals_job(spark, _base(spark, "windowed_channel_hate_rate", out_dir),
                        "channel string, window_start timestamp, window_end timestamp", "records bigint, hate_records bigint",
                        counted).finish(data_dir)
    return result.withColumn("hate_share", F.col("hate_records") / F.col("records"))


def relayed_records(records: DataFrame) -> DataFrame:
    """Typed columns of decodable records, and ``value``, the JSON object that the output topic gets."""
    return R.decode_records(records).select(
        "topic", "partition", "offset", "event_time", R.local_time(F.col("datetime_text")).alias("local_time"),
        "user_id", "username", "message", F.col("predict").alias("labels"),
        F.col("predict_time").alias("predict_seconds"), record_json().alias("value"))


def _relay_fields(records: DataFrame) -> DataFrame:
    """All that the relay and its quarantine need of each record, which is less than the record itself."""
    raw = F.when(F.col("reason").isNotNull(), F.col("raw"))
    return R.with_decoded_value(records).withColumn("raw", raw).drop("value", "v")


def relay_topic_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode records with the fixed schema and publish them as typed JSON records.

    Each micro-batch writes the relayed records, their JSON form in ``value``, and beside them the
    undecodable ones to a quarantine folder; readers use one attempt of each batch, so a restart
    neither loses nor repeats records. Returns the typed columns.
    """
    base = _base(spark, "relay_topic_records", out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        core.write_batch(relayed_records(batch), f"{base}/relayed", batch_id)
        core.write_batch(malformed_records(batch), f"{base}/quarantine", batch_id)

    schema = relayed_records(spark.createDataFrame([], tables.TOPIC_RECORDS_SCHEMA)).schema
    job = RecordJob(spark, base, handle, lambda: core.read_batches(spark, f"{base}/relayed", schema), _relay_fields)
    return job.finish(data_dir).drop(core.BATCH_COL, "value")


def appending_job(spark: SparkSession, base: str, table: str, schema: T.StructType, partition_by: str,
                  rows: Callable[[DataFrame], DataFrame]) -> RecordJob:
    """A job that appends rows made from each batch's decoded records to a partitioned table.

    Rows of the same partition are brought together first, so that a batch writes few files for each;
    the planner splits large partitions over several tasks.
    """
    path = f"{base}/{table}"

    def handle(records: DataFrame, batch_id: int) -> None:
        core.write_batch(rows(R.decode_records(records)).hint("rebalance", partition_by), path, batch_id, [partition_by])

    return RecordJob(spark, base, handle, lambda: core.read_batches(spark, path, schema).drop(core.BATCH_COL))


ARCHIVE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()), T.StructField("event_date", T.DateType()),
    T.StructField("raw", T.StringType()), T.StructField("channel", T.StringType()),
])


def archive_records_by_channel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every record unchanged into Parquet partitioned by channel."""
    job = appending_job(spark, _base(spark, "archive_records_by_channel", out_dir), "archive", ARCHIVE_SCHEMA, "channel",
                        lambda records: records.select("partition", "offset", "broker_time", R.utc_date(F.col("event_us")).alias(
                            "event_date"), "raw", "channel"))
    return job.finish(data_dir).select("channel", "partition", "offset", "broker_time", "event_date", "raw")


TIMESERIES_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType()), T.StructField("channel", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("username", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StringType())), T.StructField("event_date", T.DateType()),
])


def timeseries_table_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decoded records with a numeric timestamp in a table partitioned by UTC event date."""
    job = appending_job(spark, _base(spark, "timeseries_table_sink", out_dir), "table", TIMESERIES_SCHEMA, "event_date",
                        lambda records: records.filter(F.col("event_us").isNotNull()).select(
                            "event_time", "channel", "partition", "offset", "username", "message",
                            F.col("predict").alias("labels"), R.utc_date(F.col("event_us")).alias("event_date")))
    return job.finish(data_dir).select("event_date", "event_time", "channel", "partition", "offset", "username", "message", "labels")


ROUTED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()), T.StructField("raw", T.StringType()),
    T.StructField("channel", T.StringType()),
])


def route_records_by_channel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route each channel's records to its own destination from one query, then report per destination.

    The destination of a channel is its partition folder of one table (with
    Kafka it would be the record's ``topic`` column). The report reads every
    destination back: records, first and last offset and broker time.
    """
    job = appending_job(spark, _base(spark, "route_records_by_channel", out_dir), "routed", ROUTED_SCHEMA, "channel",
                        lambda records: records.select("partition", "offset", "broker_time", "raw", "channel"))
    return job.finish(data_dir).groupBy("channel").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("broker_time").alias("first_broker_time"), F.max("broker_time").alias("last_broker_time"))


# Reference SQL (DuckDB) for the final result of each stream job.

LABEL_COUNTS_SQL = RECORDS_CTE + "SELECT label, count(*) AS count FROM labels GROUP BY label"

RUNNING_LABEL_TOTALS_SQL = RECORDS_CTE + """,
k AS (SELECT ptarget AS target, plevel AS level FROM kl WHERE known),
c AS (SELECT target, level, count(*) AS total FROM k GROUP BY CUBE (target, level))
SELECT * FROM c UNION ALL
SELECT NULL, NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM c WHERE target IS NULL AND level IS NULL)
"""

LEVEL_TOTALS_SQL = RECORDS_CTE + """
SELECT l.level, count(k.plevel) AS total FROM (VALUES ('clean'), ('offensive'), ('hate')) l(level)
LEFT JOIN (SELECT plevel FROM kl WHERE known) k ON k.plevel = l.level GROUP BY l.level
"""

CLEAN_TOTAL_SQL = RECORDS_CTE + "SELECT 'clean' AS level, count(*) AS total FROM kl WHERE known AND plevel = 'clean'"

TARGET_TOTALS_SQL = RECORDS_CTE + """
SELECT t.target, count(k.ptarget) AS total
FROM (VALUES ('individual'), ('groups'), ('religion'), ('race'), ('politics')) t(target)
LEFT JOIN (SELECT ptarget FROM kl WHERE known) k ON k.ptarget = t.target GROUP BY t.target
"""

CHANNEL_LABEL_TOTALS_SQL = RECORDS_CTE + """
SELECT channel, ptarget AS target, plevel AS level, count(*) AS total FROM kl WHERE known GROUP BY ALL
"""

CHANNEL_MINUTE_TOTALS_SQL = RECORDS_CTE + """,
f AS (SELECT topic, "partition", "offset", bool_or(known AND plevel IN ('offensive', 'hate')) AS fl,
             bool_or(known AND plevel = 'hate') AS ht FROM kl GROUP BY ALL)
SELECT rt.channel, date_trunc('minute', make_timestamp(rt.us)) AS minute, count(*) AS records,
       count(*) FILTER (WHERE coalesce(f.fl, false)) AS flagged, count(*) FILTER (WHERE coalesce(f.ht, false)) AS hate
FROM rt LEFT JOIN f USING (topic, "partition", "offset") WHERE rt.us IS NOT NULL GROUP BY ALL
"""

RELAY_TOPIC_RECORDS_SQL = RECORDS_CTE + """
SELECT topic, "partition", "offset", make_timestamp(us) AS event_time,
       try_strptime(datetime_text, '%Y-%m-%d %H:%M:%S') AS local_time, user_id, username, message,
       predict AS labels, predict_time AS predict_seconds FROM rt
"""

ARCHIVE_RECORDS_BY_CHANNEL_SQL = RECORDS_CTE + """
SELECT channel, "partition", "offset", broker_time, make_timestamp(us)::DATE AS event_date, raw FROM rt
"""

TIMESERIES_TABLE_SINK_SQL = RECORDS_CTE + """
SELECT make_timestamp(us)::DATE AS event_date, make_timestamp(us) AS event_time, channel, "partition", "offset",
       username, message, predict AS labels FROM rt WHERE us IS NOT NULL
"""

ROUTE_RECORDS_BY_CHANNEL_SQL = RECORDS_CTE + """
SELECT channel, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time FROM rt GROUP BY channel
"""

WINDOWED_CHANNEL_HATE_RATE_SQL = RECORDS_CTE + """,
f AS (SELECT topic, "partition", "offset", bool_or(known AND plevel = 'hate') AS ht FROM kl GROUP BY ALL),
w AS (SELECT rt.channel, time_bucket(INTERVAL 5 MINUTE, make_timestamp(rt.us)) AS window_start,
             coalesce(f.ht, false) AS ht FROM rt LEFT JOIN f USING (topic, "partition", "offset") WHERE rt.us IS NOT NULL)
SELECT channel, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS records,
       count(*) FILTER (WHERE ht) AS hate_records, count(*) FILTER (WHERE ht) / count(*) AS hate_share
FROM w GROUP BY ALL
"""

LANDED_OFFSET_RANGES_SQL = """
WITH o AS (SELECT topic, "partition", "offset", count(*) AS n, min(broker_time) AS lo, max(broker_time) AS hi
           FROM topic_records GROUP BY ALL),
r AS (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM o),
g AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, sum(n)::BIGINT AS landed,
             min(lo) AS first_broker_time, max(hi) AS last_broker_time FROM r GROUP BY topic, "partition", run)
SELECT topic, "partition", first_offset, last_offset,
       first_offset - lag(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset) - 1 AS missing_before,
       landed - (last_offset - first_offset + 1) AS extra_copies, first_broker_time, last_broker_time FROM g
"""
