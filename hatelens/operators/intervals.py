"""Joining intervals that overlap or nearly touch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merged_intervals(pieces: DataFrame, keys: list[str], first: str, last: str, gap: int,
                     totals: dict[str, Callable[[str], Column]], block: int | None = None) -> DataFrame:
    """Join the intervals of equal ``keys`` that overlap or lie at most ``gap`` apart.

    ``totals`` maps further columns to the aggregate that combines them (sum, min, max or the like).
    With ``block``, pieces that start in the same stretch of that length are joined first, so that a
    key with most of the rows is sorted in many tasks, and only what is left of it in one.
    """
    def joined(df: DataFrame, by: list[str]) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(first, last)
        reach = F.max(last).over(order.rowsBetween(Window.unboundedPreceding, -1))
        opens = (reach.isNull() | (F.col(first) > reach + gap)).cast("long")
        numbered = df.withColumn("_opens", opens).withColumn(
            "_run", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        return numbered.groupBy(*by, "_run").agg(
            F.min(first).alias(first), F.max(last).alias(last), *[total(name).alias(name) for name, total in totals.items()]).drop("_run")

    pieces = pieces.select(*keys, first, last, *totals)
    if block:
        pieces = joined(pieces.withColumn("_block", F.floor(F.col(first) / block)), [*keys, "_block"]).drop("_block")
    return joined(pieces, keys)
