"""Reading, storing and joining helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.session import work_dir
from hatelens.sources.tables import table_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Groups with more than 1 / MOST_HOT of all rows are joined by broadcast. There can't be more than MOST_HOT of them.
MOST_HOT = 500

#: Longer lists of ids are joined by shuffle instead of broadcast (8 MB of ids).
MOST_BROADCAST_IDS = 1_000_000


#: Documents that Arrow hands to Python at once. They are far longer than the rows its default is meant for.
MOST_ROWS_PER_BATCH = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Bound the memory that batches of long texts take in executors and their Python workers."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= MOST_ROWS_PER_BATCH:
        spark.conf.set(setting, str(MOST_ROWS_PER_BATCH))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (documents, benchmark, labels, conversations) with its own columns."""
    use_small_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the columns an operator reads, so that other columns can neither clash nor be scanned."""
    use_small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def held_out(doc_id: Column) -> Column:
    """Documents that no model learns from: a quarter, by the CRC-32 of the id written as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that a worker never holds the Python objects of thousands of texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def has_clear_ids(docs: DataFrame) -> bool:
    """Whether every row has a doc_id of its own."""
    return docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then read files that outlive any executor, and the planner knows their size.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to ``groups``, which has one row per ``key`` and its number of rows, group_size.

    A key with a large share of the rows would fill one task of a shuffled join. Such keys are few,
    whatever the size of the data, so they are broadcast; all others meet in a shuffled join.
    """
    hot = groups.where(F.col("group_size") * MOST_HOT > total)
    usual = groups.where(F.col("group_size") * MOST_HOT <= total)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(usual, key)
    return rows.join(F.broadcast(hot), key).unionByName(rest)


def with_size_checked(ids: DataFrame) -> DataFrame:
    """Mark a stored list of ids for broadcast if it is short; else the planner shuffles both sides."""
    return F.broadcast(ids) if ids.limit(MOST_BROADCAST_IDS + 1).count() <= MOST_BROADCAST_IDS else ids


def with_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in the stored list ``wanted``."""
    return docs.join(with_size_checked(wanted.select("doc_id")), "doc_id", "left_semi")


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not in the stored list ``dropped``; rows without an id stay."""
    return docs.join(with_size_checked(dropped.select("doc_id")), "doc_id", "left_anti")
