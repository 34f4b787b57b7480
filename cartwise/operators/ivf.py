"""Inverted-file (IVF) index: vectors partitioned into lists around k-means centroids.

The index is built as Spark jobs: Spark ML's k-means gives starting
centroids, then Lloyd steps run as DataFrame jobs (assign each vector to its
nearest centroid with the blocked kernel, average each list in long form)
until no vector changes list.  The result is an exact fixed point: every
centroid is the mean of its members and every vector sits in the list whose
centroid is nearest (ties to the smaller list id).

A search sends each query to its ``probes`` nearest lists and runs the exact
kernel on (list, query block, member block) groups, so a list probed by many
queries or holding many vectors is still split into bounded tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.vectors import BLOCK_ROWS, TIE_DIGITS, block_search, nearest
from cartwise.session import checkpointed

DEFAULT_LISTS = 100
# Spark ML k-means iterations for the starting centroids; Lloyd steps finish the job exactly.
KMEANS_ITER = 20


@dataclass
class IvfIndex:
    """``assignments``: (item, list_id, centroid_distance); ``centroids``: (list_id, vec)."""

    assignments: DataFrame
    centroids: DataFrame
    item_col: str
    steps: int


def _means(vectors: DataFrame, assignments: DataFrame, item_col: str) -> DataFrame:
    long_form = (assignments.select(item_col, "list_id").join(vectors, item_col)
                 .select("list_id", F.posexplode("vec").alias("idx", "x"))
                 .groupBy("list_id", "idx").agg(F.avg(F.col("x").cast("double")).alias("x")))
    return long_form.groupBy("list_id").agg(F.sort_array(F.collect_list(F.struct("idx", "x"))).alias("e")).select(
        "list_id", F.transform("e", lambda t: t["x"]).alias("vec"))


def _assign(vectors: DataFrame, centroids: DataFrame, item_col: str) -> DataFrame:
    found = nearest(vectors.select(F.col(item_col).alias("_item"), "vec"), centroids, 1, ["_item"], "list_id")
    return found.select(F.col("_item").alias(item_col), F.col("list_id").cast("int").alias("list_id"),
                        F.col("distance").alias("centroid_distance"))


def build_index(vectors: DataFrame, item_col: str, lists: int = DEFAULT_LISTS, dim: int = 128,
                seed: int = 42) -> IvfIndex:
    """Partition the ``dim``-long vectors of ``vectors`` (item_col, vec) into ``lists`` lists.

    Steps go on until no vector moves.  An assignment that comes back after others could only
    repeat for ever, so it raises an error.
    """
    spark = vectors.sparkSession
    vecs = vectors.where(F.size("vec") == F.lit(int(dim))).select(item_col, F.col("vec").cast("array<double>"))
    vecs = checkpointed(vecs)
    model = KMeans(k=int(lists), seed=seed, featuresCol="features", maxIter=KMEANS_ITER).fit(
        vecs.select(array_to_vector("vec").alias("features")))
    centers = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    centroids = checkpointed(spark.createDataFrame(centers, "list_id int, vec array<double>"))
    assignments = checkpointed(_assign(vecs, centroids, item_col))
    steps, seen, changed = 0, set(), None
    while changed != 0:
        steps += 1
        means = _means(vecs, assignments, item_col)
        centroids = checkpointed(centroids.join(means.withColumnRenamed("vec", "_mean"), "list_id", "left")
                                 .select("list_id", F.coalesce("_mean", "vec").alias("vec")))
        moved = checkpointed(_assign(vecs, centroids, item_col))
        changed = (moved.join(assignments.select(item_col, F.col("list_id").alias("_old")), item_col)
                   .where(F.col("list_id") != F.col("_old")).count())
        assignments = moved
        state = moved.agg(F.expr(f"bit_xor(xxhash64({item_col}, list_id))")).first()[0]
        if changed and state in seen:
            raise RuntimeError(f"k-means assignments repeat after {steps} steps without a fixed point")
        seen.add(state)
    return IvfIndex(assignments, centroids, item_col, steps)


def update_index(index: IvfIndex, vectors: DataFrame, batch: DataFrame) -> IvfIndex:
    """Take the vectors of ``batch`` (item_col, vec) into an index over ``vectors``; those of indexed items are replaced.

    Only lists whose members changed get a new centroid.  Their members are compared with all centroids, all other
    vectors only with the centroids that moved, until no vector changes list: the index is again an
    exact fixed point.  An empty batch changes nothing.
    """
    item = index.item_col
    new = checkpointed(batch.select(item, F.col("vec").cast("array<double>")))
    vecs = checkpointed(vectors.select(item, F.col("vec").cast("array<double>")).join(new, item, "left_anti").unionByName(new))
    centroids = index.centroids
    placed = checkpointed(_assign(new, centroids, item))
    left = index.assignments.join(new, item, "left_semi")
    touched = [row.list_id for row in placed.select("list_id").union(left.select("list_id")).distinct().collect()]
    assignments = checkpointed(index.assignments.join(new, item, "left_anti").unionByName(placed))
    steps, seen = 0, set()
    while touched:
        steps += 1
        changed = F.col("list_id").isin(touched)
        members, others = assignments.where(changed), assignments.where(~changed)
        means = _means(vecs, members, item).withColumnRenamed("vec", "_mean")
        centroids = checkpointed(centroids.join(means, "list_id", "left").select("list_id", F.coalesce("_mean", "vec").alias("vec")))
        again = _assign(vecs.join(members, item, "left_semi"), centroids, item)
        drawn = _assign(vecs.join(others, item, "left_semi"), centroids.where(changed), item)

        def choice(table: str):
            distance = F.col(f"{table}.centroid_distance")
            return F.struct(F.round(distance, TIE_DIGITS).alias("tie"), F.col(f"{table}.list_id").alias("list_id"),
                            distance.alias("centroid_distance"))

        stay = others.alias("now").join(drawn.alias("drawn"), item).select(item, F.least(choice("now"), choice("drawn")).alias("best"))
        after = checkpointed(again.unionByName(stay.select(item, "best.list_id", "best.centroid_distance")))
        moves = after.join(assignments.select(item, F.col("list_id").alias("_old")), item).where("list_id <> _old")
        touched = [row[0] for row in moves.select(F.explode(F.array("list_id", "_old"))).distinct().collect()]
        assignments = after
        state = after.agg(F.expr(f"bit_xor(xxhash64({item}, list_id))")).first()[0]
        if touched and state in seen:
            raise RuntimeError(f"k-means assignments repeat after {steps} steps without a fixed point")
        seen.add(state)
    return IvfIndex(assignments, centroids, item, steps)


def search(index: IvfIndex, vectors: DataFrame, queries: DataFrame, k: int, probes: int,
           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Approximate ``k`` nearest indexed items of each query, probing its ``probes`` nearest lists.

    ``queries`` has (query_id, vec); the query itself is never returned.
    Distances are exact; only the candidate set is approximate.
    """
    item = index.item_col
    probed = nearest(queries.select("query_id", "vec"), index.centroids, probes, ["query_id"], "list_id").select(
        "query_id", F.col("list_id").cast("int").alias("list_id"))
    members = index.assignments.select(item, "list_id").join(
        vectors.select(item, F.col("vec").alias("_vec")), item)
    per_list = members.groupBy("list_id").agg(F.count(F.lit(1)).alias("n"))
    asked = probed.groupBy("list_id").agg(F.count(F.lit(1)).alias("n"))
    n_sub = max(1, math.ceil((per_list.agg(F.max("n")).first()[0] or 0) / block_rows))
    n_qb = max(1, math.ceil((asked.agg(F.max("n")).first()[0] or 0) / block_rows))
    left = (probed.join(queries.select("query_id", F.col("vec").alias("_vec")), "query_id")
            .withColumn("_qb", F.pmod(F.xxhash64("query_id"), F.lit(n_qb)).cast("int"))
            .withColumn("_sub", F.explode(F.sequence(F.lit(0), F.lit(n_sub - 1)))))
    right = (members.withColumn("_sub", F.pmod(F.xxhash64(item), F.lit(n_sub)).cast("int"))
             .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(n_qb - 1)))))
    n_lists = index.centroids.count()
    found = block_search(left, right, ["list_id", "_sub", "_qb"], k, ["query_id"], item,
                         vectors.schema[item].dataType, self_col="query_id", n_groups=n_lists * n_sub * n_qb)
    return found.select("query_id", "rank", item, "distance")


def ivf_index_build(product_embeddings: DataFrame, lists: int = DEFAULT_LISTS) -> DataFrame:
    """List assignment of every 128-long product vector: (product_id, list_id, centroid_distance)."""
    vectors = product_embeddings.select("product_id", F.col("embedding").alias("vec"))
    return build_index(vectors, "product_id", lists).assignments


def ivf_knn(product_embeddings: DataFrame, probes: int = 1, top_n: int = 10, lists: int = DEFAULT_LISTS) -> DataFrame:
    """Approximate nearest other products of every 128-long product vector."""
    vectors = product_embeddings.select("product_id", F.col("embedding").alias("vec")).where(F.size("vec") == 128)
    index = build_index(vectors, "product_id", lists)
    queries = vectors.select(F.col("product_id").alias("query_id"), "vec")
    return search(index, vectors, queries, top_n, probes)


def ivf_customer_knn(customer_embeddings: DataFrame, probes: int = 1, k: int = 20,
                     lists: int = DEFAULT_LISTS) -> DataFrame:
    """Approximate nearest other customers of every 128-long customer vector."""
    vectors = customer_embeddings.select("customer_id", F.col("embedding").alias("vec")).where(F.size("vec") == 128)
    index = build_index(vectors, "customer_id", lists)
    queries = vectors.select(F.col("customer_id").alias("query_id"), "vec")
    return search(index, vectors, queries, k, probes)
