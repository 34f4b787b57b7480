"""Exact neighbour searches against brute force in DuckDB, and the kernel's block merge."""

import os

import pytest
from pyspark.sql import functions as F

from cartwise.functions.vectors import nearest
from cartwise.operators import neighbors as N
from cartwise.operators.pruned_search import own_neighbors
from cartwise.plans import jobs
from oracle import assert_same, duck

CASES = [
    (jobs.customer_knn, N.CUSTOMER_KNN_SQL),
    (jobs.similar_customers, N.SIMILAR_CUSTOMERS_SQL),
    (jobs.product_knn, N.PRODUCT_KNN_SQL),
    (jobs.similar_products, N.SIMILAR_PRODUCTS_SQL),
    (jobs.neighbor_product_quantities, N.NEIGHBOR_PRODUCT_QUANTITIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_small_blocks_give_the_same_answer(spark, sf_dir):
    """Many small blocks (merged by the window) equal one block."""
    vecs = (spark.read.parquet(f"{sf_dir}/customer_embeddings.parquet")
            .select("customer_id", F.col("embedding").alias("vec")))
    queries = vecs.select(F.col("customer_id").alias("query_id"), "vec")
    one = nearest(queries, vecs, 7, ["query_id"], "customer_id", self_col="query_id")
    many = nearest(queries, vecs, 7, ["query_id"], "customer_id", self_col="query_id", block_rows=50)
    cols = ["query_id", "rank", "customer_id"]
    assert sorted(one.select(*cols).collect()) == sorted(many.select(*cols).collect())


def test_ties_and_zero_vectors(spark):
    """Identical vectors tie and go to the smaller id; zero vectors are candidates."""
    rows = [(1, [0.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 1.0]), (5, [0.0, 0.0]),
            (6, [1.0, 0.0, 0.0])]  # the last has another length and never meets the rest
    vecs = spark.createDataFrame(rows, "customer_id bigint, vec array<float>")
    queries = vecs.select(F.col("customer_id").alias("query_id"), "vec")
    got = nearest(queries, vecs, 3, ["query_id"], "customer_id", self_col="query_id")
    lists = {}
    for r in got.orderBy("query_id", "rank").collect():
        lists.setdefault(r.query_id, []).append(r.customer_id)
    assert lists[1] == [5, 2, 3]
    assert lists[2] == [3, 1, 5]
    assert 6 not in lists


def test_vectors_are_not_copied_per_block(spark, sf_dir):
    """A vector meets every block where it lies: no row per vector and block goes through a shuffle."""
    vecs = (spark.read.parquet(f"{sf_dir}/customer_embeddings.parquet")
            .select("customer_id", F.col("embedding").alias("vec")))
    queries = vecs.select(F.col("customer_id").alias("query_id"), "vec")
    for found in (nearest(queries, vecs, 7, ["query_id"], "customer_id", self_col="query_id", block_rows=50),
                  own_neighbors(vecs, "customer_id", 7, block_rows=50)):
        assert "explode(" not in found._jdf.queryExecution().executedPlan().toString()
