"""Exact duplicate removal against a persistent digest index.

The index is a Parquet table with one row per distinct text: its SHA-256 and the document that
stands for it. It is bucketed and sorted by digest, so a new batch is matched by a sort-merge
anti-join that shuffles only the batch, however large the index has grown, and then appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.llm.common import (WHITE_SPACE, has_clear_ids, id_and_text, join_groups, read_corpus_table, stored,
                                 unused_name, with_size_checked, without_ids)
from hatelens.session import work_dir


def text_digest(text: Column) -> Column:
    """SHA-256 in hex of the text with each run of white space replaced by one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ").cast("binary"), 256)


class DigestIndex:
    """The digest index at ``path``, created if there is none.

    A later session opens it with the same path and the same number of buckets. Choose that
    number so that one bucket of the largest index to come (about 50 bytes a text) suits a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id BIGINT)
            USING parquet CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS
            LOCATION '{path}'""")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> None:
        """Append the texts of ``groups`` (text_sha256, first_id), one row each, that the index lacks."""
        new = groups.hint("merge").join(self.rows().select("text_sha256"), "text_sha256", "left_anti")
        new = new.select("text_sha256", F.col("first_id").alias("keep_id"))
        new.repartition(self.buckets, "text_sha256").write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Match a batch of documents (doc_id, text) against the index and add its new texts to it.

    Returns one row per input row: doc_id, keep_id (the document that stands for the text: the one
    in the index, else the smallest id of the batch), group_size (rows of the batch with this
    text), kept and text_sha256. Null and empty texts are equal. Rows that repeat an id with the
    same text are kept or dropped together. A row without an id is kept only where no row with its
    text has an id. An empty batch gives an empty result and leaves the index as it was.
    """
    digests = stored(id_and_text(docs).select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "digests")
    groups = stored(digests.groupBy("text_sha256").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size")), "digest-groups")
    index.add(groups)
    known = groups.hint("merge").join(index.rows(), "text_sha256").select("text_sha256", "keep_id", "group_size")
    return join_groups(digests, known, "text_sha256", digests.count()).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the session's shared work folder."""
    return DigestIndex(spark, work_dir(spark, "digest-index"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document kept for its text, over the whole documents table."""
    return deduplicate(read_corpus_table(spark, data_dir, "documents"), new_index(spark))


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``docs`` with one row per text, all columns kept, also where ids repeat or are missing."""
    found = deduplicate(docs, index)
    if has_clear_ids(found):
        return without_ids(docs, stored(found.where(~F.col("kept")).select("doc_id"), "exact-duplicates"))
    # Such an id doesn't tell which row goes, but together with the digest of its text it does.
    name = unused_name(docs, "row_key")
    dropped = found.where(~F.col("kept")).select(F.concat_ws(":", "text_sha256", "doc_id").alias(name)).distinct()
    marked = docs.withColumn(name, F.concat_ws(":", text_digest(F.col("text")), F.col("doc_id").cast("long")))
    return (marked.join(with_size_checked(stored(dropped, "exact-duplicates")), name, "left_anti")
            .dropDuplicates([name]).drop(name))
