"""Record jobs without exact SQL: JSON round trip, approximate distincts and percentiles."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from hatelens.plans import records
from hatelens.sources import tables
from hatelens.sources import records as R
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


def test_encoded_json_round_trips_decoded_fields(spark, folder):
    enc = {(r.topic, r.partition, r.offset): json.loads(r.json) for r in records.encode_records_json(spark, folder).collect()}
    dec = records.decode_topic_records(spark, folder).collect()
    times = {(r.topic, r.partition, r.offset): r.event_time for r in records.normalize_record_times(spark, folder).collect()}
    assert len(enc) == len(dec)
    for r in dec:
        obj = enc[(r.topic, r.partition, r.offset)]
        expected = {"user_id": r.user_id, "username": r.username, "message": r.message, "labels": r.predict,
                    "predict_seconds": r.predict_time}
        for k, v in expected.items():
            assert obj.get(k) == v, (k, obj, r)
        t = times[(r.topic, r.partition, r.offset)]
        assert (t is None) == ("event_time" not in obj)
        assert all(v is not None for v in obj.values())


def test_approx_distinct_within_five_percent(spark, folder):
    recs = records._records(spark, folder)
    exact = {r.channel: (r.n, r.a) for r in recs.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("username").alias("a")).collect()}
    got = records.approx_distinct_authors(spark, folder).collect()
    assert {r.channel for r in got} == set(exact)
    for r in got:
        n, a = exact[r.channel]
        assert r.records == n and abs(r.authors - a) <= 0.05 * a


def test_latency_percentiles_within_rank_error(spark, folder):
    values = {}
    for r in records._records(spark, folder).filter(F.col("predict_time").isNotNull()).collect():
        values.setdefault(r.channel, []).append(r.predict_time)
    for r in records.latency_percentiles(spark, folder).collect():
        xs = sorted(values[r.channel])
        n = len(xs)
        assert r.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r.channel, q, v)


def test_dedupe_marks_retries(spark, folder):
    rows = records.dedupe_topic_records(spark, folder).collect()
    assert all(r.first_offset <= r.offset and r.copies >= 1 for r in rows)


def test_hourly_flag_rate_by_platform_on_built_rows(spark, tmp_path):
    # Made-up records and chat items for this test only.
    hour = 1_772_413_200_000  # an exact UTC hour in epoch milliseconds
    rows = [
        ("vid00000001", 0, 1, {"timestamp": hour + 5, "predict": ["individual#hate"]}),
        ("vid00000001", 0, 1, {"timestamp": hour + 5, "predict": ["individual#hate"]}),  # re-landed copy
        ("vid00000001", 0, 2, {"timestamp": hour + 9, "predict": ["race#clean", "sports#hate"]}),
        ("vid00000001", 0, 3, {"timestamp": hour + 3_600_000, "predict": []}),
        ("vid00000001", 0, 4, {"timestamp": hour + 7, "message": "not scored"}),
        ("vid00000001", 0, 5, {"predict": ["groups#offensive"]}),  # no event time
        ("both_names", 0, 1, {"timestamp": (hour + 1) / 1000, "predict": ["politics: offensive"]}),
        ("no_items", 0, 1, {"timestamp": hour, "predict": ["religion#hate"]}),
        ("no_items", 0, 2, None),
    ]
    recs = spark.createDataFrame(
        [(t, p, o, None, None if v is None else json.dumps(v).encode()) for t, p, o, v in rows],
        "topic string, partition int, offset bigint, broker_time timestamp, value binary")
    items = spark.createDataFrame([("youtube", "vid00000001"), ("tiktok", "both_names"), ("youtube", "both_names"),
                                   ("tiktok", "idle_room")], "platform string, channel string")
    recs.write.parquet(str(tmp_path / "topic_records.parquet"))
    items.write.parquet(str(tmp_path / "chat_items.parquet"))
    got = {(r.platform, r.hour_start.replace(tzinfo=None) if r.hour_start else None):
           (r.scored_records, r.flagged_records, r.flag_share)
           for r in records.hourly_flag_rate_by_platform(spark, str(tmp_path)).collect()}
    start = spark.sql(f"SELECT timestamp_millis({hour}) AS t").first().t
    later = spark.sql(f"SELECT timestamp_millis({hour + 3_600_000}) AS t").first().t
    assert got == {
        ("youtube", start): (2, 1, 0.5),
        ("youtube", later): (1, 0, 0.0),
        ("tiktok", start): (1, 1, 1.0),
        ("unknown", start): (1, 1, 1.0),
    }


def test_channel_session_summary_on_built_rows(spark, tmp_path):
    # Made-up records for this test only.
    t0 = 1_772_413_200_000
    rows = [
        ("room_a", 0, 1, {"timestamp": t0, "username": "ann", "predict": ["groups#offensive"]}),
        ("room_a", 0, 1, {"timestamp": t0, "username": "ann", "predict": ["groups#offensive"]}),  # re-landed copy
        ("room_a", 0, 2, {"timestamp": t0 + 60_000, "username": "ann", "predict": ["groups#clean"]}),
        ("room_a", 0, 3, {"timestamp": t0 + 120_000, "username": "bob", "predict": ["religon#hate"]}),
        ("room_a", 0, 4, {"username": None, "predict": ["race#hate"]}),
        ("room_b", 0, 1, {"timestamp": t0, "message": "not scored"}),
        ("room_b", 0, 2, "truncated {"),
    ]
    recs = spark.createDataFrame(
        [(t, p, o, None, (v if isinstance(v, str) else json.dumps(v)).encode()) for t, p, o, v in rows],
        "topic string, partition int, offset bigint, broker_time timestamp, value binary")
    recs.write.parquet(str(tmp_path / "topic_records.parquet"))
    got = {r.channel: r for r in records.channel_session_summary(spark, str(tmp_path)).collect()}
    first = spark.sql(f"SELECT timestamp_millis({t0}) AS a, timestamp_millis({t0 + 120_000}) AS b").first()
    a, b = got["room_a"], got["room_b"]
    assert (a.records, a.authors, a.scored_records, a.flagged_records, a.flag_share) == (4, 2, 4, 2, 0.5)
    assert (a.first_event_time, a.last_event_time) == (first.a, first.b)
    assert (b.records, b.authors, b.scored_records, b.flagged_records, b.flag_share) == (1, 0, 0, 0, None)
    assert set(got) == {"room_a", "room_b"}


def test_exact_times_and_strict_json(spark):
    """Values made up for the test: long fractions, huge clocks, trailing text, repeated keys."""
    from hatelens.plans.records import malformed_records

    values = {
        '{"timestamp": 1700000000.1234567}': 1700000000123456, '{"timestamp": 1700000000123.4567}': 1700000000123456,
        '{"timestamp": -1.5000019}': -1500001, '{"timestamp": 1, "timestamp": 2}': 2000000,
        '{"timestamp": 1700000000123456789}': "bad_timestamp", '{"timestamp": 1e25}': "bad_timestamp",
        '{"timestamp": "12"}': "bad_timestamp", '{"timestamp": 1} trailing': "unparseable",
        '{"timestamp": 1}{"timestamp": 2}': "unparseable", '{"timestamp": 1},{"timestamp": 2}': "unparseable",
        "null": "not_object", "[1]": "not_object", "": "unparseable", '{"timestamp"': "unparseable"}
    rows = [("t", 0, i, None, bytearray(value.encode())) for i, value in enumerate(values)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, broker_time timestamp, value binary")
    found = {r.offset: r.event_us for r in R.decode_records(records).where("event_us IS NOT NULL").collect()}
    set_aside = {r.offset: r.reason for r in malformed_records(records).collect()}
    assert not found.keys() & set_aside.keys()
    assert found | set_aside == dict(enumerate(values.values()))


def test_filters_do_not_parse_values_again(spark):
    records = spark.createDataFrame([("a", 0, 1, None, bytearray(b'{"timestamp": 1, "message": "x"}'))], tables.TOPIC_RECORDS_SCHEMA)
    decoded = R.decode_records(R.distinct_records(records)).where("event_us IS NOT NULL AND message IS NOT NULL")
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2  # two forms of each value, and only after copies are dropped
    assert plan.rindex("parseJson") < plan.index("Aggregate")
    assert decoded.count() == 1
