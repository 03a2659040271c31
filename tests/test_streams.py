"""Streams: several micro-batches give the batch result, and a restart adds nothing."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from hatelens.plans.records import encode_records_json
from hatelens.sources import tables
from hatelens.streaming import chat as chat_streams
from hatelens.streaming import core
from hatelens.streaming import records as record_streams
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.fixture(scope="module")
def split_tables(tmp_path_factory):
    """The sf0.001 topic records and chat items, each landed as four files."""
    src = os.path.join(data_root(), "sf0.001")
    dst = tmp_path_factory.mktemp("landed")
    for name in ("topic_records", "chat_items"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        folder = dst / f"{name}.parquet"
        folder.mkdir()
        step = (table.num_rows + 3) // 4
        for i in range(4):
            pq.write_table(table.slice(i * step, step), folder / f"part-{i}.parquet")
    return src, str(dst)


@pytest.fixture
def batches_of_one_file(spark):
    spark.conf.set("hatelens.stream.maxFilesPerTrigger", "1")
    yield
    spark.conf.unset("hatelens.stream.maxFilesPerTrigger")


@pytest.fixture(scope="module")
def topic_files(tmp_path_factory):
    """The sf0.001 topic records landed as one file per topic, so that times go back with each file.

    One record more, made up for the test, has a clock far in the future and lands first.
    """
    table = pq.read_table(os.path.join(data_root(), "sf0.001", "topic_records.parquet"))
    row = table.slice(0, 1).to_pylist()[0] | {
        "topic": "clock", "broker_time": dt.datetime(2099, 1, 1, tzinfo=dt.timezone.utc),
        "value": b'{"timestamp": 4070908800000, "message": "hi", "predict": ["race#hate"]}'}
    future = pa.Table.from_pylist([row], schema=table.schema)
    whole, landed = tmp_path_factory.mktemp("whole"), tmp_path_factory.mktemp("topics")
    pq.write_table(pa.concat_tables([future, table]), whole / "topic_records.parquet")
    topics = sorted(set(table["topic"].to_pylist()))
    parts = [future] + [table.filter(pc.equal(table["topic"], topic)) for topic in topics]
    return str(whole), landed, parts


@pytest.mark.parametrize("name", [
    "archive_records_by_channel", "relay_topic_records", "running_label_totals", "channel_minute_totals",
    "windowed_channel_hate_rate", "timeseries_table_sink", "landed_offset_ranges"])
def test_no_record_is_too_late(spark, topic_files, batches_of_one_file, tmp_path, name):
    whole, _, parts = topic_files
    folder = tmp_path / "landed" / "topic_records.parquet"
    folder.mkdir(parents=True)
    job, out = getattr(record_streams, name), str(tmp_path / "out")
    for i, some in enumerate((parts[:3], parts[3:])):  # the second half lands after a restart
        pq.write_table(some[0], folder / f"part-{i}-0.parquet")
        pq.write_table(pa.concat_tables(some[1:]), folder / f"part-{i}-1.parquet")
        found = job(spark, str(tmp_path / "landed"), out_dir=out)
    assert_same(found, whole, getattr(record_streams, name.upper() + "_SQL"))


@pytest.mark.parametrize("job", [record_streams.archive_records_by_channel, record_streams.route_records_by_channel])
def test_channels_get_few_files(spark, tmp_path, job):
    """Each of many channels gets one file of a batch, not one from every task."""
    time = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"channel{i % 12}", 0, i, time, bytearray(b'{"timestamp": 1704067200000, "message": "made up"}')) for i in range(600)]
    spark.createDataFrame(rows, tables.TOPIC_RECORDS_SCHEMA).write.parquet(str(tmp_path / "topic_records.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keeps tasks apart on few rows
    try:
        found = job(spark, str(tmp_path), out_dir=str(tmp_path / "out")).groupBy("channel").count().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == len(list((tmp_path / "out").glob("*/batch_id=*/attempt=*/channel=*/part-*.parquet"))) == 12


def test_many_channel_folders_are_listed_by_few_tasks(spark, tmp_path):
    context, rows = spark.sparkContext, spark.range(80).selectExpr("id", "concat('channel', id) AS channel")
    core.write_batch(rows.coalesce(1), str(tmp_path), 0, ["channel"])
    context.setJobGroup("listing", "reading a table of many folders")
    try:
        found = core.read_batches(spark, str(tmp_path), rows.schema)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(stage).numTasks for stage in stages) <= 4 * context.defaultParallelism
    assert found.select("channel").distinct().count() == 80


def test_relay_publishes_json(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.001")
    typed = record_streams.relay_topic_records(spark, src, out_dir=str(tmp_path / "relay"))
    published = spark.read.parquet(str(tmp_path / "relay" / "relayed")).select("topic", "partition", "offset", "value")
    expected = encode_records_json(spark, src)
    assert published.exceptAll(expected).count() == 0 and published.count() == typed.count() == expected.count()


def test_relay_reads_each_batch_once(spark, batches_of_one_file, tmp_path, monkeypatch):
    """Copies, null keys and malformed records included; all of them are made up for the test."""
    time, nothing = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), (None, None, None, None)
    good, other = b'{"timestamp": 1704067200000, "message": "hi"}', b'{"timestamp": 1704067200}'
    landed = [[("a", 0, 1, time, good), ("a", 0, 1, time, good), ("a", 0, 2, time, b"no json"), ("a", 0, 3, time, b"[1]"), (*nothing, good)],
              [("a", 0, 1, time, good), ("a", 0, 4, time, b'{"message": "no time"}'), ("a", 0, 5, time, None), (*nothing, other)]]
    for rows in landed:
        table = spark.createDataFrame([(*keys, value and bytearray(value)) for *keys, value in rows], tables.TOPIC_RECORDS_SCHEMA)
        table.coalesce(1).write.mode("append").parquet(str(tmp_path / "topic_records.parquet"))
    queries, finish = [], core.finish
    monkeypatch.setattr(core, "finish", lambda query: (finish(query), queries.append(query)))
    relayed = record_streams.relay_topic_records(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert sorted((r.offset or 0, r.message or "") for r in relayed.collect()) == [(0, ""), (0, "hi"), (1, "hi"), (4, "no time")]
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine")).select("offset", "reason", "raw")
    assert sorted(map(tuple, quarantine.collect())) == [
        (2, "unparseable", "no json"), (3, "not_object", "[1]"), (4, "bad_timestamp", '{"message": "no time"}'), (5, "unparseable", None)]
    ranges = record_streams.LandedOffsets(spark, str(tmp_path / "out" / "offsets")).ranges().where("topic = 'a'")
    assert [(r.first_offset, r.last_offset, r.landed) for r in ranges.collect()] == [(1, 5, 7)]
    assert [progress["numInputRows"] for progress in queries[0].recentProgress] == [len(rows) for rows in landed]


JOBS = [
    ("running_label_totals", ["target", "level"]),
    ("channel_minute_totals", ["channel", "minute"]),
    ("label_counts", ["label"]),
    ("relay_topic_records", None),
    ("archive_records_by_channel", None),
]


@pytest.mark.parametrize("name,keys", JOBS)
def test_micro_batches_equal_batch_result(spark, split_tables, batches_of_one_file, tmp_path, name, keys):
    src, landed = split_tables
    job = getattr(record_streams, name)
    sql = getattr(record_streams, name.upper() + "_SQL")
    out = str(tmp_path / "out")
    assert_same(job(spark, landed, out_dir=out), src, sql)
    # A restart on the same folder continues from the checkpoint and adds nothing.
    assert_same(job(spark, landed, out_dir=out), src, sql)


def test_chat_ingest_micro_batches_and_restart(spark, split_tables, batches_of_one_file, tmp_path):
    src, landed = split_tables
    out = str(tmp_path / "chat")
    assert_same(chat_streams.ingest_chat_items(spark, landed, out_dir=out), src, chat_streams.INGEST_CHAT_ITEMS_SQL)
    assert_same(chat_streams.ingest_chat_items(spark, landed, out_dir=out), src, chat_streams.INGEST_CHAT_ITEMS_SQL)
