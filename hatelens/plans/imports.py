"""Importing shipped files into the tables that all other jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.session import work_dir
from hatelens.sources import files
from hatelens.sources.sinks import write_parquet
from hatelens.sources.tables import CORPUS_SCHEMA, table_path

SPLITS = ["train", "dev", "test"]


def import_shipped_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import ``train.csv``, ``dev.csv``, ``test.csv``, ``slang.txt`` and ``stop_words.txt`` of a folder.

    They become the tables annotated_comments, slang_terms and stop_words in ``out_dir``, which
    other jobs then take as their folder of tables. Returns the comments, with the split that each came from.
    """
    out_dir = out_dir or work_dir(spark, "imported")
    source = data_dir.rstrip("/")
    corpus = reduce(DataFrame.unionByName, [
        files.read_corpus_file(spark, f"{source}/{split}.csv").withColumn("split", F.lit(split)) for split in SPLITS])
    write_parquet(files.read_slang_file(spark, f"{source}/slang.txt"), table_path(out_dir, "slang_terms"))
    write_parquet(files.read_stop_word_file(spark, f"{source}/stop_words.txt"), table_path(out_dir, "stop_words"))
    return write_parquet(corpus.select(*CORPUS_SCHEMA.names), table_path(out_dir, "annotated_comments"))
