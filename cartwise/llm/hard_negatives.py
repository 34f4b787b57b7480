"""Hard negatives by a vertical scan of vector tables (BOND, de Vries et al., 2002).

Vectors are stored in blocks, dimension by dimension, with the smallest and largest value of
each.  An anchor reads a block's dimensions in the order of its own largest components.  After
each step, the values still to come bound the score of every row from below and above, and
rows that can't be wanted any more are dropped.  What is left at the end has exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.ranking import top_k
from cartwise.session import checkpointed

ROWS_PER_BLOCK = 8192
ANCHORS_PER_GROUP = 2048
# After so many dimensions, and each time they double, candidates are dropped.
FIRST_DIMENSIONS = 8
# Tiles of one anchor group and one block are dealt to at most so many tasks.
MOST_TASKS = 20_000

Wanted = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Block:
    """Rows of a vector table, dimension by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, wanted: Wanted) -> tuple[np.ndarray, np.ndarray]:
        """The rows that stay wanted, with their exact scores; ``wanted`` judges bounds of the scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        # What the dimensions from the k-th on can add at least and at most.
        least = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0)
        most = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0)
        scores = np.zeros(len(rows))
        start, end = 0, FIRST_DIMENSIONS
        while start < len(order) and len(rows):
            end = min(end, len(order))
            for dimension in order[start:end]:
                scores += anchor[dimension] * self.columns[dimension][rows]
            keep = np.flatnonzero(wanted(scores + least[end], scores + most[end]))
            rows, scores = rows[keep], scores[keep]
            start, end = end, 2 * end
        return rows, scores


def highest(number: int) -> Wanted:
    """Rows that may be among the ``number`` best: their upper bound reaches the best lower bounds."""
    def wanted(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        if len(lower) <= number:
            return np.ones(len(lower), bool)
        return upper >= np.partition(lower, -number)[-number]
    return wanted


def highest_in_windows(tops: np.ndarray, number: int, least_percent: int) -> Wanted:
    """Rows that may be among the ``number`` best scores from ``least_percent`` % of a top to that top, for any of the ``tops``."""
    def wanted(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(lower), bool)
        for top in tops:
            possible = (100 * upper >= least_percent * top) & (lower <= top)
            certain = lower[(100 * lower >= least_percent * top) & (upper <= top)]
            if len(certain) > number:
                possible &= upper >= np.partition(certain, -number)[-number]
            keep |= possible
        return keep
    return wanted


def best(ids: np.ndarray, scores: np.ndarray, number: int) -> np.ndarray:
    """Positions of the highest scores, ties by the smaller id."""
    return np.lexsort((ids, -scores))[:number]


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """One row per id with the components as whole numbers, ``floor(scale * x)``."""
    finite = "x -> x is not null and not isnan(x) and abs(x) < double('infinity')"
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * F.lit(scale)).cast("double"))
    return (vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))
            .where(F.expr(f"vec_id is not null and label is not null and size(vector) > 0 and forall(vector, {finite})"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
            .select("vec_id", "row.label", F.col("row.vector").alias("vector"))
            .select("vec_id", "label", whole.alias("vector"), F.size("vector").alias("length")))


def _groups(rows: DataFrame, number: int, name: str, *more: str) -> DataFrame:
    """The rows packed into ``number`` groups of about equal size for each vector length."""
    group = F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int").alias(name)
    item = F.struct("vec_id", "label", "vector", *more)
    return rows.select("length", group, item.alias("item")).groupBy("length", name).agg(F.collect_list("item").alias(name + "_rows"))


def _matrix(items: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = items.field("vector").flatten().to_numpy(zero_copy_only=False)
    return items.field("vec_id").to_numpy(), items.field("label").to_numpy(), values.reshape(len(items), -1)


def _tiles(anchors: DataFrame, anchor_groups: int, blocks: DataFrame, block_count: int) -> DataFrame:
    """Every anchor group next to every block, each pair in a row of bounded size."""
    left = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1))))
    right = blocks.withColumn("anchor", F.explode(F.sequence(F.lit(0), F.lit(anchor_groups - 1))))
    tasks = min(anchor_groups * block_count, MOST_TASKS)
    keys = ["length", "anchor", "block"]
    return left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys).select("anchor_rows", "block_rows")


def _tile_rows(batches, search: Callable[[Block, int, int, np.ndarray, pa.Scalar], Iterator[tuple]], schema: pa.Schema):
    for batch in batches:
        for k in range(batch.num_rows):
            block = Block(*_matrix(batch["block_rows"][k].values))
            anchors = batch["anchor_rows"][k].values
            rows = [row for anchor_id, label, vector, item in zip(*_matrix(anchors), anchors)
                    for row in search(block, anchor_id, label, vector, item)]
            columns = list(zip(*rows)) or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256, rows_per_block: int = ROWS_PER_BLOCK, anchors_per_group: int = ANCHORS_PER_GROUP) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score nearly as high.

    ``vectors`` has ``vec_id``, ``embedding`` and a whole-number ``label``; ``is_anchor`` is a condition on
    ``vec_id`` or ``label``.  A score is the inner product with the anchor, components rounded down to whole
    numbers after multiplying by ``scale``, so scores are exact (below 2**53) and ties are real.  An
    anchor's positives are its ``positives`` best other rows of the same label.  For each, the
    ``negatives`` best rows of other labels with a score from ``least_percent`` % of the positive's score up to
    that score are returned: anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Ties go to the smaller ``vec_id``.

    Rows without an id or label, and vectors that are null, empty or hold a null or non-finite
    component, take no part; vectors of different lengths don't meet.  Of rows with the same id, the
    first by label and vector counts.  The anchors are the query set: they meet all
    rows in tiles of bounded size, whatever the sizes of the labels.
    """
    rows = checkpointed(usable_vectors(vectors, scale))
    chosen = rows.where(is_anchor)
    counts = rows.agg(F.count("*"), F.count(F.when(is_anchor, 1))).first()
    block_count, anchor_groups = (max(1, -(-n // size)) for n, size in zip(counts, (rows_per_block, anchors_per_group)))
    blocks = checkpointed(_groups(rows, block_count, "block"))

    positive_schema = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("score", pa.int64())])

    def find_positives(block, anchor_id, label, vector, item):
        same = np.flatnonzero((block.labels == label) & (block.ids != anchor_id))
        found, scores = block.scan(vector, same, highest(positives))
        for k in best(block.ids[found], scores, positives):
            yield int(anchor_id), int(block.ids[found[k]]), int(scores[k])

    near = _tiles(_groups(chosen, anchor_groups, "anchor"), anchor_groups, blocks, block_count).mapInArrow(
        lambda batches: _tile_rows(batches, find_positives, positive_schema), "anchor_id long, positive_id long, score long")
    near = checkpointed(top_k(near, ["anchor_id"], [F.col("score").desc(), F.col("positive_id")], positives).drop("rank"))

    negative_schema = pa.schema([("anchor_id", pa.int64()), ("positive_score", pa.int64()), ("negative_id", pa.int64()),
                                 ("negative_score", pa.int64())])

    def find_negatives(block, anchor_id, label, vector, item):
        tops = np.array(item["tops"].as_py(), np.float64)
        others = np.flatnonzero(block.labels != label)
        found, scores = block.scan(vector, others, highest_in_windows(tops, negatives, least_percent))
        for top in tops:
            inside = np.flatnonzero((100 * scores >= least_percent * top) & (scores <= top))
            for k in inside[best(block.ids[found[inside]], scores[inside], negatives)]:
                yield int(anchor_id), int(top), int(block.ids[found[k]]), int(scores[k])

    # Positives with equal scores have the same window, so each is searched once.
    tops = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_set("score")).alias("tops"))
    searched = _groups(chosen.join(tops, "vec_id"), anchor_groups, "anchor", "tops")
    hard = _tiles(searched, anchor_groups, blocks, block_count).mapInArrow(
        lambda batches: _tile_rows(batches, find_negatives, negative_schema),
        "anchor_id long, positive_score long, negative_id long, negative_score long")
    hard = top_k(hard, ["anchor_id", "positive_score"], [F.col("negative_score").desc(), F.col("negative_id")], negatives)
    return near.withColumnRenamed("score", "positive_score").join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

