"""Ranking helpers that never put a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k.

    Spark trims each group to its first ``k`` rows within every task before the shuffle
    (``WindowGroupLimit`` in the plan), so the final ranking sorts at most ``k`` rows a group and
    task. ``order`` must be a total order so that the result is deterministic.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n under a total ``order`` without a single-partition window.

    Rows are range-partitioned and sorted; each partition numbers its rows
    locally, and a tiny table of per-partition counts (one row per partition)
    supplies the offsets. The sorted table is checkpointed so both passes see
    the same partitioning.
    """
    spark = df.sparkSession
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    sorted_df = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = sorted_df.checkpoint(eager=True)
    first = sorted_df.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = first.select(
        "_pid", "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    ranked = sorted_df.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(
        rank_col, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_mid") - F.col("_first") + 1).cast("long")
    ).drop("_pid", "_mid", "_first", "_before")
