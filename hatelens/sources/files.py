"""Readers for the files that the corpus and its dictionaries are shipped in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hatelens.labels import TARGETS

CORPUS_FILE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("content", T.StringType()),
    *[T.StructField(target, T.IntegerType()) for target in TARGETS]])


def read_corpus_file(spark: SparkSession, path: str) -> DataFrame:
    """Comments of one CSV file, or folder of files, exactly as written.

    Fields with commas, quotes or line breaks are quoted, and quotes in them doubled; backslashes,
    outer spaces and words such as NA mean themselves. Null content reads as empty. A row that
    doesn't fit the columns, or a header with other names, is an error. A field may hold line breaks,
    so one file is read by one task: ship a large corpus as a folder of files.
    """
    # The parser would rewrite line breaks inside fields if it took CRLF for the end of a line. So lines
    # end in LF, and what is left of a CRLF belongs to the last column.
    first = spark.read.text(path, lineSep="\n").first()
    rest = "\r" if first and first[0].endswith("\r") else ""
    *columns, last = CORPUS_FILE_SCHEMA.fields
    schema = T.StructType([*columns, T.StructField(last.name + rest, T.StringType())])
    rows = spark.read.csv(path, schema=schema, header=True, enforceSchema=False, multiLine=True, lineSep="\n", quote='"', escape='"',
                          mode="FAILFAST", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    rows = rows.toDF(*CORPUS_FILE_SCHEMA.names)
    written = F.nullif(F.rtrim(last.name, F.lit("\r")), F.lit(""))
    number = written.try_cast("int")
    wrong = F.raise_error(F.concat(F.lit("not a level: "), written)).cast("int")
    return rows.withColumn("content", F.coalesce("content", F.lit(""))).withColumn(
        last.name, F.when(written.isNull() | number.isNotNull(), number).otherwise(wrong))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of one small file with their numbers from 1, without those that are empty."""
    text = F.regexp_replace("value", "^﻿", "")
    return (spark.read.text(path, wholetext=True).select(F.posexplode(F.split(text, "\r?\n")).alias("line_no", "line"))
            .where("line <> ''").withColumn("line_no", F.col("line_no") + 1))


def read_slang_file(spark: SparkSession, path: str) -> DataFrame:
    """Slang terms of a file with a term, a tab and its expansion on each line, and no header."""
    tab = F.instr("line", "\t")
    return _lines(spark, path).select(
        "line_no", F.when(tab > 0, F.substring_index("line", "\t", 1)).otherwise(F.col("line")).alias("slang"),
        F.when(tab > 0, F.substr("line", tab + 1)).alias("expansion"))


def read_stop_word_file(spark: SparkSession, path: str) -> DataFrame:
    """Stop words of a file with one entry on each line, spaces and case kept."""
    return _lines(spark, path).select(F.col("line").alias("word"))
