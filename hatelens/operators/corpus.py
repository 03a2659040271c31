"""Operators over the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatelens.functions.labels import level_vector, valid_levels
from hatelens.functions.text import whitespace_split
from hatelens.labels import LEVEL_COLUMNS, N_LEVELS, TARGETS


def with_levels(corpus: DataFrame) -> DataFrame:
    """Corpus rows with ``levels`` (array in target order) and a ``valid`` flag."""
    return corpus.withColumn("levels", level_vector()).withColumn("valid", valid_levels())


def valid_corpus(corpus: DataFrame) -> DataFrame:
    """Rows whose five levels are all non-null and in 0-3, as ``id, content, split, levels``."""
    return corpus.filter(valid_levels()).select("id", "content", "split", level_vector().alias("levels"))


def quarantine_reason() -> F.Column:
    """Why a corpus row is invalid: the first level column that is null or out of range."""
    reason = F.lit(None).cast("string")
    for c in reversed(LEVEL_COLUMNS):
        reason = (F.when(F.col(c).isNull(), F.lit(f"{c} is null"))
                  .when(~F.col(c).between(0, N_LEVELS - 1), F.concat(F.lit(f"{c} out of range: "), F.col(c).cast("string")))
                  .otherwise(reason))
    return reason


def split_label_distribution(corpus: DataFrame) -> DataFrame:
    """Valid rows per split, target and level, zero counts included.

    One aggregation with twenty conditional counts per split (no explode of the
    corpus), then the small per-split row is unpivoted.
    """
    valid = valid_levels()
    aggs = []
    for t, c in enumerate(LEVEL_COLUMNS):
        for lv in range(N_LEVELS):
            aggs.append(F.count_if(valid & (F.col(c) == lv)).alias(f"c_{t}_{lv}"))
    per_split = corpus.groupBy("split").agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(TARGETS[t]).alias("target"), F.lit(lv).alias("level"), F.col(f"c_{t}_{lv}").alias("rows"))
        for t in range(len(TARGETS)) for lv in range(N_LEVELS)])
    return (per_split.select("split", F.inline(cells))
            .select("split", "target", F.col("level").cast("int"), F.col("rows").cast("long")))


def token_lengths(corpus: DataFrame) -> DataFrame:
    """``split, n``: white-space separated words per row (null content has 0)."""
    return corpus.select("split", F.size(whitespace_split(F.col("content"))).alias("n"))
