"""Jobs that keep running, what they remember between batches, and incidents in any order of landing."""

from __future__ import annotations

import datetime as dt
import json
import random
import time

import pytest

from hatelens.sources import tables
from hatelens.streaming import incidents, records, state

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def record(offset, minute, labels=("race#hate",), name="a", topic="live"):
    """A topic record made up for the test."""
    value = {"timestamp": int((START.timestamp() + 60 * minute) * 1000), "username": name, "message": "m", "predict": list(labels)}
    return topic, 0, offset, START, bytearray(json.dumps(value).encode())


def land(spark, folder, rows):
    """Add one file of records to a folder that a stream reads."""
    spark.createDataFrame(rows, tables.TOPIC_RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder / "topic_records.parquet"))


def incidents_by_hand(rows):
    """Incidents of distinct records: sort by time and part where more than 30 minutes lie between two."""
    found, last = [], {}
    for topic, _, offset, _, value in sorted({(r[0], r[2]): r for r in rows}.values(), key=lambda r: json.loads(r[4])["timestamp"]):
        fields = json.loads(value)
        targets = {label.split("#")[0] for label in fields["predict"] if label.endswith("#hate")}
        if not targets:
            continue
        at = fields["timestamp"]
        if topic not in last or at - last[topic]["last"] > 30 * 60_000:
            last[topic] = {"channel": topic, "first": at, "records": 0, "names": set(), "targets": set()}
            found.append(last[topic])
        last[topic]["last"] = at
        last[topic]["records"] += 1
        last[topic]["names"] |= {fields["username"]} - {None}
        last[topic]["targets"] |= targets
    return {(i["channel"], i["first"], i["last"], i["records"], len(i["names"]), tuple(sorted(i["targets"]))) for i in found}


def as_found(result):
    return {(r.channel, round(r.first_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
             round(r.last_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r.records, r.authors, tuple(sorted(r.targets)))
            for r in result.collect()}


@pytest.fixture
def utc(monkeypatch):
    """Collected timestamps come in local time."""
    monkeypatch.setenv("TZ", "UTC")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_incidents_equal_a_plain_grouping_in_any_order(spark, utc, tmp_path):
    random.seed(5)
    rows = [record(i, random.randint(0, 900), random.choice([("race#hate",), ("groups#hate", "race#clean"), ("race#clean",)]),
                   random.choice(["a", "b", "c", None]), random.choice(["live", "Live"])) for i in range(60)]
    random.shuffle(rows)
    whole = []
    for part in (rows[:25], rows[25:45] + rows[:5], rows[45:]):  # each part after a restart, the second with copies
        land(spark, tmp_path, part)
        whole += part
        found = incidents.live_hate_incidents(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
        assert as_found(found) == incidents_by_hand(whole)


def test_late_record_joins_two_incidents(spark, utc, tmp_path):
    minute = 60_000
    zero = int(START.timestamp() * 1000)
    for part, expected in (([record(0, 0), record(1, 50, name="b")], {(0, 0, 1, 1), (50, 50, 1, 1)}), ([record(2, 25)], {(0, 50, 3, 2)})):
        land(spark, tmp_path, part)
        found = as_found(incidents.live_hate_incidents(spark, str(tmp_path), out_dir=str(tmp_path / "out")))
        assert {((a - zero) // minute, (b - zero) // minute, n, m) for _, a, b, n, m, _ in found} == expected


def wait_for(condition, seconds=90):
    end = time.monotonic() + seconds
    while time.monotonic() < end:
        if condition():
            return True
        time.sleep(0.5)
    return False


def test_job_runs_until_it_is_stopped(spark, tmp_path):
    land(spark, tmp_path, [record(0, 0), record(1, 1, ["race: clean"])])
    published = []
    job = records.label_totals_job(spark, str(tmp_path / "out"), publish=lambda rows, batch: published.append((batch, rows.count())))
    query = job.start(records.raw_topic_stream(spark, str(tmp_path)), interval="1 second")
    try:
        def total():
            return {r.total for r in job.result().where("target IS NULL AND level IS NULL").collect()}

        assert wait_for(lambda: total() == {2})
        land(spark, tmp_path, [record(1, 1, ["race: clean"]), record(2, 2)])
        assert wait_for(lambda: total() == {3}) and query.isActive
    finally:
        query.stop()
    assert not query.isActive and {batch for batch, _ in published} >= {0, 1}


def test_a_million_offsets_leave_one_range(spark, tmp_path):
    landed = state.LandedOffsets(spark, str(tmp_path))
    rows = spark.range(1_000_000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset", "timestamp'2026-03-02' AS broker_time", "CAST(NULL AS binary) AS value")
    landed.add(rows.where("offset % 2 = 0"), 0)
    assert landed.log.current().count() == 500_000
    landed.add(rows.where("offset % 2 = 1 OR offset < 10"), 1)
    assert [(r.first_offset, r.last_offset, r.landed) for r in landed.ranges().collect()] == [(0, 999_999, 1_000_005)]
    late = spark.createDataFrame([record(999_999, 0, topic="t"), record(1_000_000, 0, topic="t"), record(5, 0)], tables.TOPIC_RECORDS_SCHEMA)
    assert {(r.topic, r.offset) for r in landed.unseen(late, 2).collect()} == {("t", 1_000_000), ("live", 5)}


def test_state_reads_a_bounded_number_of_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "COMPACT_EVERY", 3)
    log = state.KeyedLog(spark, str(tmp_path), "key string, n bigint", ["key"])
    expected = {}
    for batch in range(8):
        gone = spark.createDataFrame([(f"k{batch - 2}",)], "key string")
        log.write(spark.createDataFrame([(f"k{batch}", batch), ("all", batch), (None, batch)], "key string, n bigint"), batch, gone)
        expected = {k: v for k, v in expected.items() if k != f"k{batch - 2}"} | {f"k{batch}": batch, "all": batch, None: batch}
        assert {r.key: r.n for r in log.current().collect()} == expected
        assert len(log.folders(batch + 1)) <= 3
    assert {r.key: r.n for r in log.current(before=5).collect()} == {"k3": 3, "k4": 4, "all": 4, None: 4}


def test_progress_log_counts_every_row_once(spark, tmp_path):
    rows = [record(i, i) for i in range(5)]
    for part in (rows[:3], rows):
        land(spark, tmp_path, part)
        log = records.stream_progress_log(spark, str(tmp_path), out_dir=str(tmp_path / "out")).orderBy("batch_id").collect()
    assert [(r.batch_id, r.input_rows) for r in log] == [(0, 3), (1, 5)]
    assert log[0].started_at < log[1].started_at and all(r.duration_ms >= 0 and r.state_rows > 1 for r in log)
