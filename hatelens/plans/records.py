"""Batch jobs over topic records: decoding, times, labels, latency, quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hatelens.functions.labels import parse_label
from hatelens.operators.ranking import top_k_per_group
from hatelens.session import work_dir
from hatelens.sources import records as R
from hatelens.sources import tables

LATE_SECONDS = 300


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.decode_records(R.distinct_records(tables.topic_records(spark, data_dir)))


# Shared SQL: distinct records whose value is a JSON object, with typed fields.
RECORDS_CTE = r"""WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", broker_time,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS raw
  FROM topic_records),
o AS (SELECT *, raw::JSON AS j FROM d WHERE raw IS NOT NULL AND json_valid(raw) AND json_type(raw::JSON) = 'OBJECT'),
r AS (
  SELECT topic, topic AS channel, "partition", "offset", broker_time, raw,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN json_extract(j, '$.timestamp')::VARCHAR::DECIMAL(38, 18) END AS ts,
    CASE WHEN json_type(j, '$.datetime') = 'VARCHAR' THEN j->>'$.datetime' END AS datetime_text,
    CASE WHEN json_type(j, '$.userid') = 'VARCHAR' THEN j->>'$.userid'
         WHEN json_type(j, '$.userid') IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract(j, '$.userid')::VARCHAR END AS user_id,
    CASE WHEN json_type(j, '$.username') = 'VARCHAR' THEN j->>'$.username' END AS username,
    CASE WHEN json_type(j, '$.message') = 'VARCHAR' THEN j->>'$.message' END AS message,
    CASE WHEN json_type(j, '$.predict') = 'ARRAY' THEN json_extract_string(j, '$.predict[*]') END AS predict,
    CASE WHEN json_type(j, '$."predict-time"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (j->>'$."predict-time"')::DOUBLE END AS predict_time
  FROM o),
rt AS (
  SELECT *, CASE WHEN ts >= 100000000000 THEN trunc(ts * 1000) ELSE trunc(ts * 1000000) END::BIGINT AS us FROM r),
labels AS (
  SELECT channel, topic, "partition", "offset", username, unnest(predict) AS label, generate_subscripts(predict, 1) - 1 AS pos
  FROM rt),
parsed AS (
  SELECT *, CASE WHEN h > 0 AND (c = 0 OR h < c) THEN '#' WHEN c > 0 THEN ': ' END AS sep FROM (
    SELECT *, strpos(label, '#') AS h, strpos(label, ': ') AS c FROM labels)),
lp AS (
  SELECT *, CASE WHEN sep IS NOT NULL THEN label[1:strpos(label, sep) - 1] END AS ptarget,
            CASE WHEN sep IS NOT NULL THEN label[strpos(label, sep) + len(sep):] END AS plevel FROM parsed),
kl AS (
  SELECT *, coalesce(ptarget IN ('individual', 'groups', 'religion', 'race', 'politics')
                     AND plevel IN ('clean', 'offensive', 'hate'), false) AS known FROM lp)
"""


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every distinct record whose value is a JSON object."""
    return _records(spark, data_dir).select(
        "topic", "partition", "offset", "ts_raw", "datetime_text", "user_id", "username", "message",
        "predict", "predict_time")


DECODE_TOPIC_RECORDS_SQL = RECORDS_CTE + """
SELECT topic, "partition", "offset", round(ts, 6)::DECIMAL(20, 6) AS ts_raw, datetime_text, user_id, username, message,
       predict, predict_time FROM r
"""


def record_json() -> Column:
    """A decoded record as the JSON object that output topics carry."""
    return F.to_json(F.struct(F.col("event_us").alias("event_time"), "user_id", "username", "message",
                              F.col("predict").alias("labels"), F.col("predict_time").alias("predict_seconds")))


def encode_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record as one JSON object for the output topic; null fields are omitted."""
    return _records(spark, data_dir).select("topic", "partition", "offset", record_json().alias("json"))


def normalize_record_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time, local time, UTC event date and broker lag of each record."""
    recs = _records(spark, data_dir)
    return recs.select(
        "topic", "partition", "offset", "event_time", R.local_time(F.col("datetime_text")).alias("local_time"),
        R.utc_date(F.col("event_us")).alias("event_date"),
        R.broker_lag_seconds(F.col("broker_time"), F.col("event_us")).alias("lag_seconds"))


NORMALIZE_RECORD_TIMES_SQL = RECORDS_CTE + """
SELECT topic, "partition", "offset", make_timestamp(us) AS event_time,
       try_strptime(datetime_text, '%Y-%m-%d %H:%M:%S') AS local_time,
       (make_timestamp(us))::DATE AS event_date,
       (epoch_us(broker_time) - us) / 1000000.0 AS lag_seconds FROM rt
"""


def explode_record_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per predicted label with its position, parsed when known."""
    recs = (_records(spark, data_dir)
            .select("topic", "partition", "offset", F.posexplode_outer("predict").alias("pos", "label"))
            .filter(F.col("pos").isNotNull()))
    p = parse_label(F.col("label"))
    return recs.select("topic", "partition", "offset", F.col("pos").cast("int"), "label",
                       F.when(p["known"], p["target"]).alias("target"), F.when(p["known"], p["level"]).alias("level"))


EXPLODE_RECORD_LABELS_SQL = RECORDS_CTE + """
SELECT topic, "partition", "offset", pos::INT AS pos, label,
       CASE WHEN known THEN ptarget END AS target, CASE WHEN known THEN plevel END AS level FROM kl
"""


def parse_rendered_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct label string with its separator, parsed parts and whether it is known."""
    labels = (_records(spark, data_dir).select(F.posexplode_outer("predict").alias("pos", "label"))
              .filter(F.col("pos").isNotNull()).select("label").distinct())
    p = parse_label(F.col("label"))
    return labels.select("label", p["separator"].alias("separator"), p["target"].alias("target"),
                         p["level"].alias("level"), p["known"].alias("known"))


PARSE_RENDERED_LABELS_SQL = RECORDS_CTE + """
SELECT DISTINCT label, sep AS separator, ptarget AS target, plevel AS level, known FROM kl
"""


def scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: scored records and the mean, maximum and total scoring seconds."""
    scored = _records(spark, data_dir).filter(F.col("predict_time").isNotNull())
    return scored.groupBy("channel").agg(
        F.count(F.lit(1)).alias("records"), F.avg("predict_time").alias("mean_seconds"),
        F.max("predict_time").alias("max_seconds"), F.sum("predict_time").alias("total_seconds"))


SCORING_LATENCY_SQL = RECORDS_CTE + """
SELECT channel, count(*) AS records, avg(predict_time) AS mean_seconds, max(predict_time) AS max_seconds,
       sum(predict_time) AS total_seconds FROM r WHERE predict_time IS NOT NULL GROUP BY channel
"""


def _has_known_level(level: str) -> F.Column:
    return F.exists(R.record_labels(F.col("predict")), lambda x: x["level"] == level)


def top_flagged_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per channel, the ``k`` authors with the most records carrying a known hate label.

    Counts are aggregated per (channel, author) first, so the ranking sees one row an author.
    """
    hate = _records(spark, data_dir).filter(F.col("username").isNotNull() & _has_known_level("hate"))
    counts = hate.groupBy("channel", "username").agg(F.count(F.lit(1)).alias("hate_records"))
    ranked = top_k_per_group(counts, ["channel"], [F.col("hate_records").desc(), F.col("username").asc()], k)
    return ranked.select("channel", F.col("rank").cast("int"), "username", "hate_records")


TOP_FLAGGED_AUTHORS_SQL = RECORDS_CTE + """,
h AS (SELECT DISTINCT channel, topic, "partition", "offset", username FROM kl WHERE known AND plevel = 'hate' AND username IS NOT NULL),
c AS (SELECT channel, username, count(*) AS hate_records FROM h GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY hate_records DESC, username) AS rank FROM c)
SELECT channel, rank::INT AS rank, username, hate_records FROM rk WHERE rank <= 10
"""


def author_repeat_offenders(spark: SparkSession, data_dir: str, min_channels: int = 3) -> DataFrame:
    """Authors with records carrying a known hate label in at least ``min_channels`` channels.

    Per author: the number of such channels, the channels in code-point order,
    the number of such records, and their first and last event time. The
    per-author channel set is bounded by the number of channels and is built
    with partial aggregation.
    """
    hate = _records(spark, data_dir).filter(F.col("username").isNotNull() & _has_known_level("hate"))
    per_author = hate.groupBy("username").agg(
        F.array_sort(F.collect_set("channel")).alias("channel_list"),
        F.count(F.lit(1)).alias("hate_records"),
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))
    return (per_author.withColumn("channels", F.size("channel_list").cast("long"))
            .filter(F.col("channels") >= min_channels)
            .select("username", "channels", "channel_list", "hate_records", "first_event_time", "last_event_time"))


AUTHOR_REPEAT_OFFENDERS_SQL = RECORDS_CTE + """,
h AS (SELECT DISTINCT topic, "partition", "offset" FROM kl WHERE known AND plevel = 'hate'),
x AS (SELECT rt.* FROM rt JOIN h USING (topic, "partition", "offset") WHERE rt.username IS NOT NULL)
SELECT username, count(DISTINCT channel) AS channels, list_sort(list(DISTINCT channel)) AS channel_list,
       count(*) AS hate_records, min(make_timestamp(us)) AS first_event_time, max(make_timestamp(us)) AS last_event_time
FROM x GROUP BY username HAVING count(DISTINCT channel) >= 3
"""


def scoring_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: known labels of the scored records and their drift from the test split.

    ``drift`` is the total variation distance between the day's distribution
    of known labels over the fifteen (target, level) pairs and the same
    distribution of gold labels on the valid test rows of the corpus.
    """
    from hatelens.functions.labels import level_vector, render_labels, valid_levels
    recs = _records(spark, data_dir).filter(F.col("event_us").isNotNull())
    day_labels = (recs.select(R.utc_date(F.col("event_us")).alias("event_date"),
                              F.explode_outer(R.record_labels(F.col("predict"))).alias("l"))
                  .filter(F.col("l").isNotNull())
                  .groupBy("event_date", F.col("l.target").alias("target"), F.col("l.level").alias("level"))
                  .agg(F.count(F.lit(1)).alias("n")))
    gold = (tables.corpus(spark, data_dir).filter((F.col("split") == "test") & valid_levels())
            .select(F.explode_outer(render_labels(level_vector())).alias("label")).filter(F.col("label").isNotNull())
            .select(parse_label(F.col("label")).alias("p"))
            .groupBy(F.col("p.target").alias("target"), F.col("p.level").alias("level"))
            .agg(F.count(F.lit(1)).alias("g")))
    gold_share = gold.withColumn("q", F.col("g") / F.sum("g").over(Window.partitionBy()))
    day_share = day_labels.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("event_date")))
    days = day_labels.groupBy("event_date").agg(F.sum("n").alias("labels"))
    pairs = F.array(*[F.struct(F.lit(t).alias("target"), F.lit(lv).alias("level"))
                      for t in ("individual", "groups", "religion", "race", "politics")
                      for lv in ("clean", "offensive", "hate")])
    grid = days.select("event_date", "labels", F.inline(pairs))
    joined = (grid.join(day_share.select("event_date", "target", "level", "p"), ["event_date", "target", "level"], "left")
              .join(F.broadcast(gold_share.select("target", "level", "q")), ["target", "level"], "left"))
    return joined.groupBy("event_date", "labels").agg(
        (F.sum(F.abs(F.coalesce("p", F.lit(0.0)) - F.coalesce("q", F.lit(0.0)))) / 2).alias("drift")
    ).select("event_date", F.col("labels").cast("long"), "drift")


SCORING_DRIFT_BY_DAY_SQL = RECORDS_CTE + """,
dd AS (SELECT make_timestamp(rt.us)::DATE AS event_date, kl.ptarget AS target, kl.plevel AS level, count(*) AS n
      FROM kl JOIN rt USING (topic, "partition", "offset") WHERE kl.known AND rt.us IS NOT NULL GROUP BY ALL),
gv AS (SELECT * FROM annotated_comments WHERE split = 'test' AND individual BETWEEN 0 AND 3 AND groups BETWEEN 0 AND 3
       AND religion BETWEEN 0 AND 3 AND race BETWEEN 0 AND 3 AND politics BETWEEN 0 AND 3),
gl AS (SELECT unnest(['individual', 'groups', 'religion', 'race', 'politics']) AS target,
              unnest([individual, groups, religion, race, politics]) AS lv FROM gv),
g AS (SELECT target, ['clean', 'offensive', 'hate'][lv] AS level, count(*) AS n FROM gl WHERE lv > 0 GROUP BY ALL),
gq AS (SELECT target, level, n / sum(n) OVER () AS q FROM g),
dp AS (SELECT event_date, target, level, n / sum(n) OVER (PARTITION BY event_date) AS p FROM dd),
days AS (SELECT event_date, sum(n) AS labels FROM dd GROUP BY event_date),
grid AS (SELECT days.event_date, days.labels, t.target, l.level FROM days
         CROSS JOIN (VALUES ('individual'), ('groups'), ('religion'), ('race'), ('politics')) t(target)
         CROSS JOIN (VALUES ('clean'), ('offensive'), ('hate')) l(level))
SELECT grid.event_date, grid.labels::BIGINT AS labels,
       sum(abs(coalesce(dp.p, 0) - coalesce(gq.q, 0))) / 2 AS drift
FROM grid LEFT JOIN dp USING (event_date, target, level) LEFT JOIN gq USING (target, level)
GROUP BY ALL
"""



HOUR_MICROS = 3_600_000_000


def hourly_flag_rate_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform and UTC hour of event time: scored records and the share flagged.

    A record is scored when its ``predict`` field is an array, and flagged
    when one of its known labels has level offensive or hate. A channel's
    platform is the platform its chat items come from (the smallest name if
    items of one channel name both); channels with no chat items are
    ``unknown``. Records are counted per (channel, hour) with partial
    aggregation before the join, so a hot channel never reaches it as raw
    rows, and the channel-to-platform table is itself an aggregate. Unscored
    records are left out of the counts instead of filtered, as a filter would
    decode every record a second time.
    """
    recs = _records(spark, data_dir)
    scored = F.col("predict").isNotNull() & F.col("event_us").isNotNull()
    flagged = F.exists(R.record_labels(F.col("predict")), lambda x: x["level"].isin("offensive", "hate"))
    per_channel = recs.groupBy(
        "channel", (F.floor(F.col("event_us") / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS)).alias("hour_us")
    ).agg(F.count_if(scored).alias("n"), F.count_if(scored & flagged).alias("f")).filter("n > 0")
    platforms = (tables.chat_items(spark, data_dir).groupBy("channel")
                 .agg(F.min("platform").alias("platform")))
    joined = per_channel.join(platforms, "channel", "left").withColumn(
        "platform", F.coalesce("platform", F.lit("unknown")))
    out = joined.groupBy("platform", "hour_us").agg(F.sum("n").alias("scored_records"),
                                                    F.sum("f").alias("flagged_records"))
    return out.select("platform", F.timestamp_micros("hour_us").alias("hour_start"),
                      F.col("scored_records").cast("long"), F.col("flagged_records").cast("long"),
                      (F.col("flagged_records") / F.col("scored_records")).alias("flag_share"))


HOURLY_FLAG_RATE_BY_PLATFORM_SQL = RECORDS_CTE + """,
fl AS (SELECT DISTINCT topic, "partition", "offset" FROM kl WHERE known AND plevel IN ('offensive', 'hate')),
s AS (SELECT rt.channel, (floor(rt.us / 3600000000) * 3600000000)::BIGINT AS hour_us,
             fl.topic IS NOT NULL AS flagged
      FROM rt LEFT JOIN fl USING (topic, "partition", "offset") WHERE rt.predict IS NOT NULL AND rt.us IS NOT NULL),
p AS (SELECT channel, min(platform) AS platform FROM chat_items GROUP BY channel)
SELECT coalesce(p.platform, 'unknown') AS platform, make_timestamp(hour_us) AS hour_start,
       count(*)::BIGINT AS scored_records, count(*) FILTER (WHERE flagged)::BIGINT AS flagged_records,
       count(*) FILTER (WHERE flagged) / count(*) AS flag_share
FROM s LEFT JOIN p USING (channel) GROUP BY ALL
"""


def channel_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live channel for after-stream review.

    Per channel: first and last event time, records, distinct named authors
    (exact), scored records (``predict`` is an array), flagged records (a known
    offensive or hate label) and the flagged share of scored records (null
    when none is scored). Counts are taken per (channel, author) first, so a
    hot channel's distinct authors are counted across tasks, not in one.
    """
    recs = _records(spark, data_dir)
    flagged = F.exists(R.record_labels(F.col("predict")), lambda x: x["level"].isin("offensive", "hate"))
    per_author = recs.groupBy("channel", "username").agg(
        F.count(F.lit(1)).alias("n"), F.count("predict").alias("s"), F.count(F.when(flagged, 1)).alias("f"),
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))
    per_channel = per_author.groupBy("channel").agg(
        F.min("first_event_time").alias("first_event_time"), F.max("last_event_time").alias("last_event_time"),
        F.sum("n").cast("long").alias("records"), F.count("username").alias("authors"),
        F.sum("s").cast("long").alias("scored_records"), F.sum("f").cast("long").alias("flagged_records"))
    return per_channel.select(
        "channel", "first_event_time", "last_event_time", "records", "authors", "scored_records", "flagged_records",
        F.try_divide(F.col("flagged_records").cast("double"), F.col("scored_records")).alias("flag_share"))


CHANNEL_SESSION_SUMMARY_SQL = RECORDS_CTE + """,
fl AS (SELECT DISTINCT topic, "partition", "offset" FROM kl WHERE known AND plevel IN ('offensive', 'hate')),
s AS (SELECT rt.*, fl.topic IS NOT NULL AS flagged FROM rt LEFT JOIN fl USING (topic, "partition", "offset"))
SELECT channel, min(make_timestamp(us)) AS first_event_time, max(make_timestamp(us)) AS last_event_time,
       count(*)::BIGINT AS records, count(DISTINCT username)::BIGINT AS authors,
       count(predict)::BIGINT AS scored_records, count(*) FILTER (WHERE flagged)::BIGINT AS flagged_records,
       CASE WHEN count(predict) > 0 THEN (count(*) FILTER (WHERE flagged)) / count(predict) END AS flag_share
FROM s GROUP BY channel
"""

def approx_distinct_authors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per channel: exact record count and a HyperLogLog++ estimate of distinct authors.

    ``rsd`` 0.01 keeps estimates well within 5% of the exact count while each
    group's sketch stays a few kilobytes and merges map-side.
    """
    return _records(spark, data_dir).groupBy("channel").agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("username", rsd).cast("long").alias("authors"))


def latency_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of scoring seconds per channel."""
    scored = _records(spark, data_dir).filter(F.col("predict_time").isNotNull())
    q = F.percentile_approx("predict_time", [0.5, 0.95, 0.99], accuracy)
    return scored.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "channel", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def late_record_report(spark: SparkSession, data_dir: str, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per channel: records with a numeric timestamp, those over five minutes late, and the largest delay."""
    recs = _records(spark, data_dir).filter(F.col("event_us").isNotNull())
    delay = R.broker_lag_seconds(F.col("broker_time"), F.col("event_us"))
    return recs.groupBy("channel").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(delay > late_seconds).alias("late"),
        F.max(delay).alias("max_delay_seconds"))


LATE_RECORD_REPORT_SQL = RECORDS_CTE + """
SELECT channel, count(*) AS records, count(*) FILTER (WHERE (epoch_us(broker_time) - us) / 1000000.0 > 300) AS late,
       max((epoch_us(broker_time) - us) / 1000000.0) AS max_delay_seconds FROM rt WHERE us IS NOT NULL GROUP BY channel
"""


def malformed_records(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the reason; works on streams too."""
    return (R.with_decoded_value(records).filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "broker_time", "reason", "raw"))


def quarantine_malformed_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table: distinct records that fail decoding, with the reason.

    Reasons are unparseable, not_object, and bad_timestamp for a timestamp that is absent, not a
    number, or no time in the years 1 to 9999. The table lies in ``out_dir`` or a new work folder.
    """
    out = out_dir or work_dir(spark, "quarantine_malformed_records")
    found = malformed_records(R.distinct_records(tables.topic_records(spark, data_dir)))
    found.write.parquet(out)
    return spark.read.schema(found.schema).parquet(out)


QUARANTINE_MALFORMED_RECORDS_SQL = r"""WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", broker_time,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS raw
  FROM topic_records),
c AS (SELECT *, CASE
    WHEN raw IS NULL OR NOT json_valid(raw) THEN 'unparseable'
    WHEN json_type(raw::JSON) <> 'OBJECT' THEN 'not_object'
    WHEN json_type(raw::JSON, '$.timestamp') IS NULL
      OR json_type(raw::JSON, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'bad_timestamp' END AS reason
  FROM d)
SELECT topic, "partition", "offset", broker_time, reason, raw FROM c WHERE reason IS NOT NULL
"""


def dedupe_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies per record identity and the first offset carrying a byte-identical value.

    Both steps are aggregations with map-side partial results: landed copies
    per identity, and the smallest offset per (topic, partition, value), which
    is joined back on a value hash plus the value. A value repeated very often
    (a hot retry or a flood of nulls) therefore never lands whole in one task;
    a null value only matches null (null-safe join).
    """
    rows = tables.topic_records(spark, data_dir).withColumn("h", F.xxhash64("value"))
    per_record = rows.groupBy("topic", "partition", "offset", "h", "value").agg(F.count(F.lit(1)).alias("copies"))
    first = (per_record.groupBy("topic", "partition", "h", "value").agg(F.min("offset").alias("first_offset"))
             .select(F.col("topic").alias("t"), F.col("partition").alias("p"), F.col("h").alias("vh"),
                     F.col("value").alias("v"), "first_offset"))
    cond = ((per_record["topic"] == first["t"]) & (per_record["partition"] == first["p"])
            & (per_record["h"] == first["vh"]) & per_record["value"].eqNullSafe(first["v"]))
    return per_record.join(first, cond).select("topic", "partition", "offset", "copies", "first_offset")


DEDUPE_TOPIC_RECORDS_SQL = """
WITH c AS (SELECT topic, "partition", "offset", any_value(value) AS value, count(*) AS copies
           FROM topic_records GROUP BY ALL)
SELECT topic, "partition", "offset", copies,
       min("offset") OVER (PARTITION BY topic, "partition", value) AS first_offset FROM c
"""


def unknown_chat_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of chat messages that no dictionary knows, with their use, to extend the slang dictionary.

    Words are runs of letters, marks, digits and underscores with at least one letter, compared
    exactly. Counts are first summed per word and channel, so a frequent word costs one row a
    channel after that.
    """
    known = (tables.slang_terms(spark, data_dir).select(F.col("slang").alias("word"))
             .union(tables.stop_words(spark, data_dir).select("word")))
    lexicon = tables.word_lexicon(spark, data_dir).select("word")
    known = known.union(lexicon).union(lexicon.select(F.explode(F.split("word", "_")))).distinct()

    found = F.filter(F.regexp_extract_all("message", F.lit(r"([\p{L}\p{M}\p{N}_]+)"), F.lit(1)), lambda w: w.rlike(r"\p{L}"))
    messages = _records(spark, data_dir).where("message IS NOT NULL").select(
        "channel", found.alias("words"), _has_known_level("hate").cast("long").alias("hate"))
    # Each word once for every occurrence and once for the record.
    uses = messages.select("channel", "hate", F.inline_outer(F.concat(
        F.transform("words", lambda w: F.struct(w.alias("word"), F.lit(1).alias("occurrence"), F.lit(0).alias("record"))),
        F.transform(F.array_distinct("words"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("occurrence"), F.lit(1).alias("record"))))))
    by_channel = uses.where("word IS NOT NULL").groupBy("word", "channel").agg(
        F.sum("occurrence").alias("occurrences"), F.sum("record").alias("records"),
        F.sum(F.col("record") * F.col("hate")).alias("hate_records"))
    return by_channel.join(known, "word", "left_anti").groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("channels"), F.sum("hate_records").alias("hate_records"))


UNKNOWN_CHAT_WORDS_SQL = RECORDS_CTE + r""",
hate AS (SELECT DISTINCT topic, "partition", "offset", 1 AS hate FROM kl WHERE known AND plevel = 'hate'),
w AS (SELECT topic, "partition", "offset", unnest(regexp_extract_all(message, '[\p{L}\p{M}\p{N}_]+')) AS word
      FROM r WHERE message IS NOT NULL),
n AS (SELECT topic, "partition", "offset", word, count(*) AS n FROM w WHERE regexp_matches(word, '\p{L}') GROUP BY ALL),
known_words AS (
  SELECT slang AS word FROM slang_terms UNION SELECT word FROM stop_words UNION SELECT word FROM word_lexicon
  UNION SELECT unnest(string_split(word, '_')) FROM word_lexicon)
SELECT word, sum(n)::BIGINT AS occurrences, count(*) AS records, count(DISTINCT topic) AS channels,
       count(hate) AS hate_records
FROM n LEFT JOIN hate USING (topic, "partition", "offset") ANTI JOIN known_words USING (word) GROUP BY word
"""
