"""Hate incidents: stretches of a live stream in which hate-labelled records follow each other closely.

An incident is a longest run of one channel's records with a hate label, with neighbours at most 30
minutes apart. A late record counts like any other, and may join two incidents into one. Authors are
kept as rows, one per incident and author, so that an incident can have any number of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.labels import TARGETS
from hatelens.operators.intervals import merged_intervals
from hatelens.plans.records import RECORDS_CTE
from hatelens.session import work_dir
from hatelens.sources import records as R
from hatelens.sources.sinks import write_parquet
from hatelens.streaming.records import Publish, RecordJob
from hatelens.streaming.state import KeyedLog

MINUTE, DAY = 60_000_000, 86_400_000_000

INCIDENTS = "channel string, first_us bigint, last_us bigint, records bigint, authors bigint, targets int"
AUTHORS = "channel string, first_us bigint, username string"


def hate_records(records: DataFrame) -> DataFrame:
    """Decoded records with a hate label and a time: channel, their time twice, username and hated targets as bits."""
    hated = F.transform(F.filter(R.record_labels(F.col("predict")), lambda x: x["level"] == "hate"), lambda x: x["target"])
    bits = R.computed_once(hated, lambda found: sum(
        (F.when(F.array_contains(found, target), 1 << i).otherwise(0) for i, target in enumerate(TARGETS)), F.lit(0)))
    return records.filter(F.col("event_us").isNotNull()).select(
        "channel", F.col("event_us").alias("first_us"), F.col("event_us").alias("last_us"), "username", bits.alias("targets"),
        F.lit(1).cast("long").alias("records")).filter("targets > 0")


def _incident_of(rows: DataFrame, incidents: DataFrame) -> DataFrame:
    """``rows`` (channel, first_us and more) with the start of the incident that each falls into as first_us."""
    spans = incidents.select(F.col("channel").alias("c"), F.col("first_us").alias("low"), F.col("last_us").alias("high"))
    found = rows.join(spans, (F.col("channel") == F.col("c")) & F.col("first_us").between(F.col("low"), F.col("high")))
    return found.withColumn("first_us", F.col("low")).select(*rows.columns)


def hate_incidents_job(spark: SparkSession, out_dir: str, gap_minutes: int = 30, publish: Publish | None = None) -> RecordJob:
    """Incidents of every channel, updated after each micro-batch.

    Times are epoch microseconds, and targets bits, in the rows that ``publish`` gets; an incident
    that grew or was joined with another appears again with its new extent. See ``readable_incidents``.
    """
    base, gap = out_dir.rstrip("/"), gap_minutes * MINUTE
    incidents = KeyedLog(spark, f"{base}/incidents", INCIDENTS, ["channel", "first_us"])
    authors = KeyedLog(spark, f"{base}/authors", AUTHORS, ["channel", "first_us", "username"])
    totals = {"records": F.sum, "targets": F.bit_or}

    def written(part: DataFrame) -> DataFrame:
        # Written rather than cached: plans over cached tables still spell out how they were made.
        return write_parquet(part, work_dir(spark, "incident_parts"))

    def handle(records: DataFrame, batch_id: int) -> None:
        new = written(hate_records(R.decode_records(records)))
        pieces = merged_intervals(new, ["channel"], "first_us", "last_us", gap, totals, block=DAY)
        near = pieces.select(F.col("channel").alias("c"), (F.col("first_us") - gap).alias("low"), (F.col("last_us") + gap).alias("high"))
        old = incidents.current(batch_id).join(
            near, (F.col("channel") == F.col("c")) & (F.col("last_us") >= F.col("low")) & (F.col("first_us") <= F.col("high")),
            "left_semi")
        old = written(old)
        merged = written(merged_intervals(old.drop("authors").unionByName(pieces), ["channel"], "first_us", "last_us", gap, totals))

        known = authors.current(batch_id).join(old.select("channel", "first_us"), ["channel", "first_us"], "left_semi")
        named = new.where(F.col("username").isNotNull()).select("channel", "first_us", "username")
        held = written(_incident_of(known.unionByName(named), merged).distinct())
        counts = held.groupBy("channel", "first_us").agg(F.count(F.lit(1)).alias("authors"))
        changed = merged.join(counts, ["channel", "first_us"], "left").withColumn("authors", F.coalesce("authors", F.lit(0)))

        authors.write(held.join(known, authors.keys, "left_anti"), batch_id, removed=known.join(held, authors.keys, "left_anti"))
        changed = incidents.write(changed, batch_id, removed=old.join(merged, incidents.keys, "left_anti"))
        if publish:
            publish(changed, batch_id)

    return RecordJob(spark, base, handle, lambda: readable_incidents(incidents.current()))


def readable_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents with timestamps and the names of their targets."""
    names = F.filter(F.array(*[F.when(F.col("targets").bitwiseAND(F.lit(1 << i)) > 0, name) for i, name in enumerate(TARGETS)]),
                     lambda name: name.isNotNull())
    return incidents.select("channel", F.timestamp_micros("first_us").alias("first_time"),
                            F.timestamp_micros("last_us").alias("last_time"), "records", "authors", names.alias("targets"))


def live_hate_incidents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """When each live channel was attacked, by how many authors and against whom, over the landed topic records."""
    return hate_incidents_job(spark, out_dir or work_dir(spark, "live_hate_incidents")).finish(data_dir)


# Reference SQL (DuckDB): all hate records sorted at once.
LIVE_HATE_INCIDENTS_SQL = RECORDS_CTE + """,
h AS (SELECT rt.channel, rt.us, rt.username, kl.ptarget FROM rt JOIN kl USING (topic, "partition", "offset")
      WHERE rt.us IS NOT NULL AND kl.known AND kl.plevel = 'hate'),
s AS (SELECT *, us - lag(us) OVER (PARTITION BY channel ORDER BY us) > 1800000000 AS opens FROM h),
runs AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY channel ORDER BY us) AS run FROM s),
n AS (SELECT rt.channel, rt.us FROM rt WHERE EXISTS (
        SELECT 1 FROM kl WHERE kl.topic = rt.topic AND kl."partition" = rt."partition" AND kl."offset" = rt."offset"
        AND kl.known AND kl.plevel = 'hate') AND rt.us IS NOT NULL),
g AS (SELECT channel, run, min(us) AS lo, max(us) AS hi, count(DISTINCT username) AS authors,
             list_filter(['individual', 'groups', 'religion', 'race', 'politics'],
                         lambda t: list_contains(list(ptarget), t)) AS targets
      FROM runs GROUP BY channel, run)
SELECT g.channel, make_timestamp(lo) AS first_time, make_timestamp(hi) AS last_time,
       (SELECT count(*) FROM n WHERE n.channel = g.channel AND n.us BETWEEN g.lo AND g.hi) AS records, authors, targets
FROM g
"""
