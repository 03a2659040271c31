"""Dictionary tables: slang, stop words and pretrained word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A value of a vector line: an optionally signed decimal number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def slang_dictionary(slang_terms: DataFrame) -> DataFrame:
    """One row per slang key; the lowest line of a repeated key wins.

    Keys are compared exactly. Output: ``slang, expansion, line_no``.
    """
    first = (slang_terms.groupBy("slang")
             .agg(F.min(F.struct("line_no", "expansion")).alias("w")))
    return first.select("slang", F.col("w.expansion").alias("expansion"), F.col("w.line_no").alias("line_no"))


def slang_conflicts(slang_terms: DataFrame) -> DataFrame:
    """Slang keys on two or more lines, with their line numbers and expansions in line order."""
    grouped = (slang_terms.groupBy("slang")
               .agg(F.array_sort(F.collect_list(F.struct("line_no", "expansion"))).alias("e"))
               .filter(F.size("e") > 1))
    expansions = F.transform("e", lambda x: x["expansion"])
    return grouped.select(
        "slang",
        F.transform("e", lambda x: x["line_no"]).alias("lines"),
        expansions.alias("expansions"),
        (F.size(F.array_distinct(expansions)) > 1).alias("conflicting"))


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """One row per distinct entry, compared exactly (spaces and case kept)."""
    return stop_words.select("word").distinct()


def vector_dimension(vector_lines: DataFrame) -> int:
    """The dimension declared by the header line (line 1: ``count dim``)."""
    header = vector_lines.filter(F.col("line_no") == 1).select(
        F.element_at(F.split("line", " "), 2).cast("int").alias("d")).first()
    if header is None or header["d"] is None:
        raise ValueError("vector file has no readable header line")
    return int(header["d"])


def word_vectors(vector_lines: DataFrame, dim: int | None = None) -> DataFrame:
    """Parse ``word v1 .. vd`` lines into ``word, vector array<float>, line_no``.

    Only lines with exactly ``d`` values that all parse as decimals are used;
    for a word on several used lines the highest line number wins.
    """
    d = vector_dimension(vector_lines) if dim is None else dim
    parts = vector_lines.filter(F.col("line_no") != 1).select(
        "line_no", F.split("line", " ").alias("p"))
    values = F.slice("p", 2, F.greatest(F.size("p") - 1, F.lit(1)))
    parsed = (parts
              .filter((F.size("p") == d + 1)
                      & F.forall(values, lambda v: v.rlike(DECIMAL_PATTERN)))
              .select("line_no", F.element_at("p", 1).alias("word"),
                      F.transform(values, lambda v: v.cast("float")).alias("vector")))
    best = parsed.groupBy("word").agg(F.max_by(F.struct("vector", "line_no"), "line_no").alias("w"))
    return best.select("word", F.col("w.vector").alias("vector"), F.col("w.line_no").alias("line_no"))
