"""Exact nearest neighbours within one table of vectors, without comparing all pairs.

Some of the vectors serve as pivots, and every vector belongs to the list of its nearest
pivot.  Lists near each other are packed into the same blocks, so the vectors around a query in its own
block give a bound on the distance of its k-th neighbour.  By the triangle inequality, a list
whose center is farther away than that bound plus the list's radius can't hold a neighbour, so
only the other lists are searched.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.blocks import TIE_DIGITS, meet_all, pack, single_precision
from cartwise.functions.ranking import top_k
from cartwise.functions.vectors import BLOCK_ROWS, QUERY_BLOCK_ROWS, nearest
from cartwise.session import checkpointed

# Pivots are sent to every task: at most so many, about the square root of the number of vectors.
MAX_LISTS = 4096
# Up to so many blocks, comparing all pairs takes less time than the jobs that rule lists out.
FEW_BLOCKS = 8


def choose_pivots(vectors: DataFrame, item_col: str, lists: int) -> list[np.ndarray]:
    """``lists`` vectors chosen by a hash of their id, and one of every length; list ``i`` belongs to pivot ``i``."""
    some = vectors.orderBy(F.xxhash64(item_col), item_col).limit(lists).select("vec")
    lengths = vectors.groupBy(F.size("vec")).agg(F.min("vec").alias("vec")).select("vec")
    return in_order([np.array(row["vec"], np.float64) for row in some.unionByName(lengths).distinct().collect()])


def in_order(pivots: list[np.ndarray]) -> list[np.ndarray]:
    """``pivots`` by length, each followed by the nearest of those left, so that lists near each other share blocks."""
    ordered = []
    for length in sorted({len(pivot) for pivot in pivots}):
        left = np.stack([pivot for pivot in pivots if len(pivot) == length])
        at = 0
        while len(left):
            ordered.append(left[at])
            left = np.delete(left, at, axis=0)
            if len(left):
                at = int(((left - ordered[-1]) ** 2).sum(1).argmin())
    return ordered


def into_lists(vectors: DataFrame, item_col: str, pivots: list[np.ndarray]) -> DataFrame:
    """``vectors`` with the number of the nearest pivot of their length."""
    numbers: dict[int, list[int]] = {}
    for number, pivot in enumerate(pivots):
        numbers.setdefault(len(pivot), []).append(number)
    by_length = {length: (np.array(own), np.stack([pivots[i] for i in own])) for length, own in numbers.items()}

    def run(frames):
        for frame in frames:
            lists = np.empty(len(frame), np.int32)
            for length, rows in frame["vec"].groupby(frame["vec"].map(len).to_numpy()).indices.items():
                own, centers = by_length[length]
                for at in range(0, len(rows), 1024):
                    part = rows[at:at + 1024]
                    measured = np.stack(frame["vec"].to_numpy()[part]).astype(np.float64)
                    lists[part] = own[((centers * centers).sum(1) / 2 - measured @ centers.T).argmin(axis=1)]
            yield frame.assign(list_id=lists)

    kinds = {name: vectors.schema[name].dataType.simpleString() for name in (item_col, "vec")}
    return vectors.select(item_col, "vec").mapInPandas(run, f"{item_col} {kinds[item_col]}, vec {kinds['vec']}, list_id int")


def own_neighbors(vectors: DataFrame, item_col: str, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every row of ``vectors`` (item_col, vec), the ``k`` other rows nearest to it: (query_id, rank, item_col, distance).

    Ids are unique; only vectors of equal length are compared, and ties go to the smaller id.  All
    pairs are compared in a table of few blocks, and within blocks whose vectors lie so evenly
    that more than half of the pairs would be left anyway.  The result is the same either way.
    """
    rows = vectors.count()
    if rows <= FEW_BLOCKS * block_rows:
        queries = vectors.select(F.col(item_col).alias("query_id"), "vec")
        return nearest(queries, vectors, k, ["query_id"], item_col, self_col="query_id", block_rows=block_rows).select(
            "query_id", "rank", item_col, "distance")
    pivots = choose_pivots(vectors, item_col, min(MAX_LISTS, math.isqrt(rows)))
    blocks = math.ceil(rows / block_rows)
    listed = checkpointed(into_lists(vectors, item_col, pivots).repartitionByRange(blocks, "list_id", item_col)
                          .sortWithinPartitions("list_id", item_col))
    query_rows = min(block_rows, QUERY_BLOCK_ROWS)
    found = meet_all(
        pack(listed.withColumnRenamed(item_col, "query_id"), ["query_id"], query_rows),
        pack(listed, [item_col, "list_id"], block_rows, "list_id").drop("list_id"),
        math.ceil(rows / query_rows), blocks, query_cols=["query_id"], item_col=item_col, k=int(k),
        single=(single_precision(listed),) * 2, self_col="query_id", same_table=True)
    return top_k(found, ["query_id"], [F.round("distance", TIE_DIGITS), F.col(item_col)], int(k)).select(
        "query_id", "rank", item_col, "distance")
