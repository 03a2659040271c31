"""Explicit schemas and readers for the input tables.

Every reader takes the folder that holds the tables (``data_dir``) and reads
``<name>.parquet`` with a declared schema, so a file with an unexpected layout
fails loudly instead of being inferred differently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("content", T.StringType()),
    T.StructField("individual", T.IntegerType()),
    T.StructField("groups", T.IntegerType()),
    T.StructField("religion", T.IntegerType()),
    T.StructField("race", T.IntegerType()),
    T.StructField("politics", T.IntegerType()),
    T.StructField("split", T.StringType()),
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
])

AUTHOR_TYPE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("badge", T.StringType()),
])

CHAT_ITEMS_SCHEMA = T.StructType([
    T.StructField("platform", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("author", AUTHOR_TYPE),
    T.StructField("message", T.StringType()),
])

CHAT_RATINGS_SCHEMA = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("item_id", T.StringType()),
    *CORPUS_SCHEMA.fields[2:7],
    T.StructField("split", T.StringType()),
])

TOPIC_RECORDS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

SLANG_SCHEMA = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("slang", T.StringType()),
    T.StructField("expansion", T.StringType()),
])

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

LEXICON_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("freq", T.LongType()),
])

VECTOR_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "annotated_comments": CORPUS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "chat_items": CHAT_ITEMS_SCHEMA,
    "chat_ratings": CHAT_RATINGS_SCHEMA,
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "slang_terms": SLANG_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "word_lexicon": LEXICON_SCHEMA,
    "vector_lines": VECTOR_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    if "://" in data_dir:
        return f"{data_dir.rstrip('/')}/{name}.parquet"
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annotated_comments")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def chat_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_items")


def chat_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_ratings")


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def slang_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "slang_terms")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def word_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lexicon")


def vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vector_lines")
