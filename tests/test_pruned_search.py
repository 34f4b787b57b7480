"""The pruned search returns what comparing all pairs returns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.functions.blocks import meet_all, pack
from cartwise.functions.vectors import nearest
from cartwise.operators.pruned_search import own_neighbors


def brute_force(vectors, k):
    """By differences, in NumPy: {id: [ids of the k nearest]}."""
    out = {}
    for own, vector in vectors:
        others = [(round(float(np.sqrt(((np.array(v) - np.array(vector)) ** 2).sum())), 9), i)
                  for i, v in vectors if i != own and len(v) == len(vector)]
        if others:
            out[own] = [i for _, i in sorted(others)[:k]]
    return out


def lists(found):
    out = {}
    for row in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(row.query_id, []).append(row.item)
    return out


@pytest.mark.parametrize("spread", [0.02, 5.0], ids=["clusters", "even"])
def test_matches_brute_force(spark, spread):
    """Clusters, many copies of one vector, a zero vector, and lengths with few vectors or only one."""
    random = np.random.default_rng(3)
    centers = random.normal(size=(6, 4))
    vectors = [(i, (centers[i % 6] + random.normal(size=4) * spread).tolist()) for i in range(240)]
    vectors += [(i, [1.0, 0.0, 0.0, 0.0]) for i in range(240, 320)]
    vectors += [(400, [0.0] * 4), (401, [1.0, 2.0]), (402, [2.0, 1.0]), (403, [0.0, 0.0]), (404, [1.0])]
    table = spark.createDataFrame(vectors, "item long, vec array<double>").repartition(3)
    assert lists(own_neighbors(table, "item", 5, block_rows=30)) == brute_force(vectors, 5)


def test_customer_vectors(spark, sf_dir):
    vectors = spark.read.parquet(f"{sf_dir}/customer_embeddings.parquet").select(
        F.col("customer_id").alias("item"), F.col("embedding").alias("vec"))
    queries = vectors.select(F.col("item").alias("query_id"), "vec")
    assert lists(own_neighbors(vectors, "item", 20, block_rows=50)) == lists(
        nearest(queries, vectors, 20, ["query_id"], "item", self_col="query_id"))


def test_empty_table(spark):
    assert own_neighbors(spark.createDataFrame([], "item long, vec array<double>"), "item", 3).count() == 0


def test_each_query_is_listed_once_for_many_blocks(spark):
    """Twenty blocks of items are searched by one task, which returns one list per query to be shuffled."""
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(40)], "item bigint, vec array<double>").coalesce(1)
    queries = pack(rows.withColumnRenamed("item", "query_id"), ["query_id"], 10)
    found = meet_all(queries, pack(rows, ["item"], 2), 4, 20, query_cols=["query_id"], item_col="item", k=1, single=(False, False))
    assert sorted((r.query_id, r["item"]) for r in found.collect()) == [(i, i) for i in range(40)]
