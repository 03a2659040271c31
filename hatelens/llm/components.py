"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatelens.llm.common import stored


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent"))).first()
    return tuple(row)


def linked_components(links: DataFrame) -> DataFrame:
    """Map each linked id but the smallest of its component to that smallest id.

    ``links`` has the columns a and b; direction, repeats and links of an id to itself don't matter.
    Returns child and parent. Large-star steps tie each node's greater neighbours to the smallest
    one, small-star steps do so with its lesser neighbours, until nothing changes: a number of
    rounds that grows with the logarithm of the longest chain.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
        least = both.groupBy("child").agg(F.min("parent").alias("least"))
        large = (both.join(least, "child").where(F.col("parent") > F.col("child"))
                 .select(F.col("parent").alias("child"), F.least("child", "least").alias("parent")).distinct())
        least = large.groupBy("child").agg(F.min("parent").alias("least"))
        small = (large.join(least, "child")
                 .select(F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(F.col("parent"))
                         .alias("child"), F.col("least").alias("parent")).distinct())
        edges = stored(small, "links")
        before, state = state, _state(edges)
        if state == before:
            return edges
