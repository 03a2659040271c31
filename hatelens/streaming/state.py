"""What a stream remembers between micro-batches, in tables instead of a state store.

Each micro-batch writes the rows that it changes, and replays write them again as a newer attempt.
Every few batches all current rows are written together, so reading the state takes a bounded number
of folders however long the stream runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hatelens.operators.intervals import merged_intervals
from hatelens.sources import records as R
from hatelens.streaming import core

#: Batches after which the current rows are written together.
COMPACT_EVERY = 16

REMOVED = "removed"


class KeyedLog:
    """A table with one current row per key, changed by micro-batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str]):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys
        self.schema = T.StructType.fromDDL(schema)
        self.stored = T.StructType([*self.schema.fields, T.StructField(REMOVED, T.BooleanType())])

    def write(self, changed: DataFrame, batch_id: int, removed: DataFrame | None = None) -> DataFrame:
        """Store the rows that a batch adds or changes, and the keys that it removes; returns the former."""
        rows = changed.select(*self.schema.names).withColumn(REMOVED, F.lit(False))
        if removed is not None:
            rows = rows.unionByName(removed.select(*self.keys).withColumn(REMOVED, F.lit(True)), allowMissingColumns=True)
        core.write_batch(rows, f"{self.path}/changes", batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            rows = self._latest([*self.folders(batch_id), (f"{self.path}/changes", batch_id)])
            core.write_batch(rows.withColumn(REMOVED, F.lit(False)), f"{self.path}/compacted", batch_id)
        return self._read([(f"{self.path}/changes", batch_id)]).where(~F.col(REMOVED)).select(*self.schema.names)

    def folders(self, before: int) -> list[tuple[str, int]]:
        """Table and batch of the folders that hold the state before a batch."""
        compacted = before // COMPACT_EVERY * COMPACT_EVERY - 1
        changes = [(f"{self.path}/changes", batch) for batch in range(compacted + 1, before)]
        return [(f"{self.path}/compacted", compacted)] * (compacted >= 0) + changes

    def _read(self, folders: list[tuple[str, int]]) -> DataFrame:
        found = [core.read_batch(self.spark, table, batch, self.stored) for table, batch in folders]
        nothing = core.no_rows(self.spark, self.stored).withColumn(core.BATCH_COL, F.lit(0).cast("long"))
        return reduce(DataFrame.unionByName, [part for part in found if part is not None] or [nothing])

    def current(self, before: int | None = None) -> DataFrame:
        """The current row of each key before batch ``before``, or after the latest batch."""
        before = core.last_batch(self.spark, f"{self.path}/changes") + 1 if before is None else before
        return self._latest(self.folders(before))

    def _latest(self, folders: list[tuple[str, int]]) -> DataFrame:
        latest = core.latest_per_key(self._read(folders), self.keys)
        return latest.where(~F.col(REMOVED)).select(*self.schema.names)


class LandedOffsets:
    """The offsets that have landed, as unbroken ranges of each topic and partition.

    A range has first_offset and last_offset, landed (rows, copies included) and the broker times of
    its earliest and latest record. A stream without gaps leaves one range, however long it runs.
    """

    PARTITION = ["topic", "partition"]
    #: Offsets that are sorted together.
    BLOCK = 100_000

    def __init__(self, spark: SparkSession, path: str):
        self.log = KeyedLog(spark, path, "topic string, partition int, first_offset bigint, last_offset bigint, landed bigint, "
                                         "first_broker_time timestamp, last_broker_time timestamp", [*self.PARTITION, "first_offset"])

    def _near(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Known ranges that the offsets of a batch may lie in or touch."""
        spans = batch.groupBy(*self.PARTITION).agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
        return (self.log.current(batch_id).join(spans, self.PARTITION)
                .where((F.col("last_offset") >= F.col("low") - 1) & (F.col("first_offset") <= F.col("high") + 1)).drop("low", "high"))

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The distinct records of a batch that no earlier batch had."""
        ranges = self._near(batch, batch_id).select(
            F.col("topic").alias("t"), F.col("partition").alias("p"), "first_offset", "last_offset")
        return R.distinct_records(batch).join(ranges, (F.col("topic") == F.col("t")) & (F.col("partition") == F.col("p"))
                                              & F.col("offset").between(F.col("first_offset"), F.col("last_offset")), "left_anti")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Remember the offsets of a batch, copies and all."""
        near = self._near(batch, batch_id).persist()
        landed = F.sum(R.COPIES) if R.COPIES in batch.columns else F.count(F.lit(1))
        offsets = batch.groupBy(*R.RECORD_KEYS).agg(
            landed.alias("landed"), F.min("broker_time").alias("first_broker_time"),
            F.max("broker_time").alias("last_broker_time"))
        new = offsets.withColumnRenamed("offset", "first_offset").withColumn("last_offset", F.col("first_offset"))
        totals = {"landed": F.sum, "first_broker_time": F.min, "last_broker_time": F.max}
        new = merged_intervals(new, self.PARTITION, "first_offset", "last_offset", 1, totals, self.BLOCK)
        ranges = merged_intervals(near.unionByName(new), self.PARTITION, "first_offset", "last_offset", 1, totals).persist()
        self.log.write(ranges, batch_id, removed=near.join(ranges, self.log.keys, "left_anti"))
        ranges.unpersist()
        near.unpersist()

    def ranges(self) -> DataFrame:
        return self.log.current()
