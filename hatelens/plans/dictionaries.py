"""Dictionary jobs: slang, stop words and pretrained word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hatelens.operators import dictionaries as D
from hatelens.sources import tables
from hatelens.sources.sinks import output_path, write_parquet


def load_slang_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One expansion per slang key (earliest line wins), written as the dictionary table."""
    d = D.slang_dictionary(tables.slang_terms(spark, data_dir))
    return write_parquet(d, output_path(spark, "load_slang_dictionary", "slang", out_dir))


LOAD_SLANG_DICTIONARY_SQL = """
SELECT slang, arg_min(expansion, line_no) AS expansion, min(line_no) AS line_no FROM slang_terms GROUP BY slang
"""


def load_stop_words(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The distinct stop-word entries, compared exactly, written as a table."""
    d = D.stop_word_set(tables.stop_words(spark, data_dir))
    return write_parquet(d, output_path(spark, "load_stop_words", "stop_words", out_dir))


LOAD_STOP_WORDS_SQL = "SELECT DISTINCT word FROM stop_words"


def slang_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slang keys on several lines, with expansions in line order and whether they disagree."""
    return D.slang_conflicts(tables.slang_terms(spark, data_dir))


SLANG_KEY_CONFLICTS_SQL = """
SELECT slang, list(line_no ORDER BY line_no) AS lines, list(expansion ORDER BY line_no) AS expansions,
       count(DISTINCT coalesce(expansion, chr(0))) > 1 AS conflicting
FROM slang_terms GROUP BY slang HAVING count(*) > 1
"""


def load_word_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Well-formed vector lines of the declared dimension, one vector per word (latest line wins)."""
    d = D.word_vectors(tables.vector_lines(spark, data_dir))
    return write_parquet(d, output_path(spark, "load_word_vectors", "vectors", out_dir))


LOAD_WORD_VECTORS_SQL = r"""
WITH h AS (SELECT split_part(line, ' ', 2)::INT AS d FROM vector_lines WHERE line_no = 1),
p AS (SELECT line_no, string_split(line, ' ') AS parts FROM vector_lines WHERE line_no <> 1),
ok AS (SELECT line_no, parts[1] AS word, parts[2:] AS vals FROM p, h
       WHERE len(parts) = h.d + 1
         AND len(list_filter(parts[2:], lambda v: NOT regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0)
SELECT word, list_transform(arg_max(vals, line_no), lambda v: v::FLOAT) AS vector, max(line_no) AS line_no
FROM ok GROUP BY word
"""
