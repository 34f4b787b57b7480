"""Near-duplicate vectors by cosine similarity, screened with int8 products.

Vectors are scaled to unit length and rounded to 8 bits.  The rounding error of each
vector is known exactly, which bounds how far the product of two rounded vectors can be
from the true cosine.  Only pairs that may reach the threshold within that bound are
computed again in double precision, so no link is lost or invented.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.grouping import components, spread, tiles
from cartwise.llm.simhash import forest
from cartwise.session import checkpointed

ROWS_PER_TILE = 2048
# Above this many components the sum of products of 8-bit values may pass 2**24, where float32 stops being exact.
FLOAT32_COMPONENTS = 1000
PAIRS_AT_ONCE = 65536


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per row of unit vectors: 8-bit values, scale, length after rounding, length of the rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    rounded = small * scale[:, None]
    return small, scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(unit - rounded, axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of ``left`` and ``right`` whose cosine is at least ``threshold``.

    If x = x' + e and y = y' + f with rounded x', y', then x.y - x'.y' = x'.f + e.y' + e.f, which
    is at most |x'||f| + |e||y'| + |e||f|.
    """
    lengths = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    a, scale_a, norm_a, error_a = quantise(left / lengths[0][:, None])
    b, scale_b, norm_b, error_b = quantise(right / lengths[1][:, None])
    exact = np.float32 if left.shape[1] <= FLOAT32_COMPONENTS else np.float64
    product = (a.astype(exact) @ b.astype(exact).T) * scale_a[:, None] * scale_b
    bound = norm_a[:, None] * error_b + error_a[:, None] * (norm_b + error_b) + 1e-9
    rows, cols = np.nonzero(product + bound >= threshold)
    keep = np.empty(len(rows), bool)
    for at in range(0, len(rows), PAIRS_AT_ONCE):
        i, j = rows[at:at + PAIRS_AT_ONCE], cols[at:at + PAIRS_AT_ONCE]
        cosine = np.einsum("ij,ij->i", left[i], right[j]) / (lengths[0][i] * lengths[1][j])
        keep[at:at + PAIRS_AT_ONCE] = cosine >= threshold
    return rows[keep], cols[keep]


def _links(threshold: float):
    """Per tile and linked vector: the number of vectors linked to it, and one neighbour that keeps the tile joined."""
    def matrix(items: pa.Array):
        size = len(items)
        values = items.field("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return items.field("node").to_numpy(), items.field("copies").to_numpy(), values.reshape(size, -1)

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                left = batch["left"][k].values
                right = batch["right"][k].values
                nodes, copies, vectors = matrix(left if len(left) else right)
                if len(left) and len(right):
                    others, other_copies, other_vectors = matrix(right)
                    rows, cols = close_pairs(vectors, other_vectors, threshold)
                    offset = len(nodes)
                    nodes = np.concatenate([nodes, others])
                    copies = np.concatenate([copies, other_copies])
                    cols = cols + offset
                    rows, cols = np.concatenate([rows, cols]), np.concatenate([cols, rows])
                else:
                    rows, cols = close_pairs(vectors, vectors, threshold)
                    rows, cols = rows[rows != cols], cols[rows != cols]
                links = np.bincount(rows, weights=copies[cols], minlength=len(nodes)).astype(np.int64)
                linked = np.nonzero(links)[0]
                pairs = np.array(forest(rows, cols), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([nodes[linked], nodes[pairs[:, 0]]]), pa.int64()),
                     pa.array(np.concatenate([nodes[linked], nodes[pairs[:, 1]]]), pa.int64()),
                     pa.array(np.concatenate([links[linked], np.zeros(len(pairs), np.int64)]), pa.int64())],
                    names=["a", "b", "links"])

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link the vectors of a label whose cosine is at least ``threshold``.

    ``vectors`` has vec_id, embedding and label.  Returns one row per input row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    vec_id reachable over links, itself included) and ``kept`` (whether it is that one).
    Rows without a label, and vectors that are null, empty, zero or hold null or non-finite
    components, link with nothing; so do vectors of different lengths.  Equal vectors of a
    label are merged before the search and counted by their number.  A null vec_id is
    linked like any other but never names a component that has another id.
    """
    finite = "x -> x is not null and not isnan(x) and abs(x) < double('infinity')"
    usable = F.expr(f"label is not null and size(embedding) > 0 and forall(embedding, {finite}) "
                    "and exists(embedding, x -> x <> 0)")
    rows = vectors.select("vec_id", "embedding", "label")
    distinct = checkpointed(
        rows.where(usable).groupBy("label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id()))
    item = F.struct("node", "copies", F.col("embedding").alias("vector"))
    met = tiles(distinct.withColumn("length", F.size("embedding")), ["label", "length"], item, ROWS_PER_TILE)
    found = checkpointed(spread(met.select("left", "right")).mapInArrow(_links(threshold), "a long, b long, links long"))
    degree = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    member = (
        distinct.drop("length").join(components(found.select("a", "b")), "node", "left").join(degree, "node", "left")
        .withColumn("component", F.coalesce("component", "node")))
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    lookup = member.join(smallest, "component").select(
        "label", "embedding", "component_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    joined = rows.join(lookup, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal vectors of the same label in the whole embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
