"""Prepare a document table for training: identify, deduplicate, decontaminate, pack.

Each stage takes the session, the documents its predecessor kept and the folder of tables. All
but the last return whole rows of documents; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hatelens.llm import benchmark_leaks, exact_dedup, language_id, near_dedup, packing
from hatelens.llm.common import read_corpus_table, stored


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return language_id.drop_unidentified(docs)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs, exact_dedup.new_index(spark))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return benchmark_leaks.drop_leaking_documents(docs, read_corpus_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("language identification", keep_identified_languages),
    ("exact deduplication", keep_distinct_texts),
    ("near deduplication", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_clear_of_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
