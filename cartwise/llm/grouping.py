"""Connected components of link tables, and bounded tiles of large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """The connected components of an undirected graph.

    ``links`` has two long columns, ``a`` and ``b``; null ends and self links are
    ignored.  Returns one row (``node``, ``component``) per node that has a link to
    another node; ``component`` is the smallest node reachable.  Every node is
    re-attached in turn to the smallest node of its neighbourhood (the large-star and
    small-star steps of Kiveris et al., 2014) until the links stop changing.  The
    table never grows, each step is written to the shared checkpoint folder, and only
    a count and a checksum reach the driver.
    """
    edges = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    before = None
    while True:
        edges = checkpointed(edges)
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if tuple(state) == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = tuple(state)
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("best"))
    return (
        both.where(F.col("other") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.least("best", "node").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("high").agg(F.min("low").alias("best"))
    moved = (
        edges.join(smallest, "high")
        .where(F.col("low") != F.col("best"))
        .select(F.col("low").alias("high"), F.col("best").alias("low"))
    )
    return moved.union(smallest.select("high", "best")).distinct()


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` over all shuffle partitions, for work that is heavy for its few bytes.

    Adaptive execution sizes tasks by bytes and would put such rows into one task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def tiles(rows: DataFrame, keys: list[str], item: Column, rows_per_tile: int) -> DataFrame:
    """Bring the rows of each group together in tiles of bounded size.

    Returns the ``keys`` and two arrays of ``item``, ``left`` and ``right``.  Any two
    rows of a group meet in exactly one tile: both in ``left`` if ``right`` is empty,
    else one on each side.  A group of n rows is dealt by hash into
    ceil(n / rows_per_tile) parts, so no task gathers a large group.  Groups of one row
    give no tile.  ``item`` values must differ within a group.
    """
    sizes = checkpointed(rows.groupBy(*keys).agg(F.count("*").alias("_rows")).where("_rows > 1"))
    dealt = (
        rows.select(*keys, item.alias("_item"))
        .join(sizes, keys)
        .withColumn("_parts", F.ceil(F.col("_rows") / F.lit(rows_per_tile)).cast("int"))
        .withColumn("_part", F.pmod(F.xxhash64("_item"), F.col("_parts")).cast("int"))
        .withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumn("_low", F.least("_part", "_with"))
        .withColumn("_high", F.greatest("_part", "_with"))
    )
    first = F.col("_part") == F.col("_low")
    return (
        dealt.groupBy(*keys, "_low", "_high")
        .agg(F.sort_array(F.collect_list(F.when(first, F.col("_item")))).alias("left"),
             F.sort_array(F.collect_list(F.when(~first, F.col("_item")))).alias("right"))
        .where(F.size("left") + F.size("right") > 1)
        .drop("_low", "_high")
    )
