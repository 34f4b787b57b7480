"""Ranking helpers: per-group top-k and global top-k with explicit tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import checkpointed


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int | None,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order, numbered from 1.

    ``order_by`` must end in a unique key so ranks are deterministic.  A literal
    ``k`` lets Spark plan a per-group limit below the shuffle.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(int(k)))
    return ranked


def global_top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table, numbered from 1.

    The limit runs first (a distributed top-k), so the numbering window only
    ever sees ``k`` rows.
    """
    head = df.orderBy(*order_by).limit(int(k))
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def with_position(df: DataFrame, order_by: Sequence[str], name: str = "position") -> DataFrame:
    """Number every row 1..n in ``order_by`` order without a single-partition window.

    Rows are range-partitioned and sorted, each row takes its index within its
    partition, and a table of per-partition counts (one row per partition)
    turns that into a global position.  The sorted rows are checkpointed so
    both passes see the same partitions.
    """
    sorted_rows = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = checkpointed(sorted_rows
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_mono", F.monotonically_increasing_id()))
    offsets = (tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select("_pid", "_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
            .drop("_pid", "_mono", "_offset"))
