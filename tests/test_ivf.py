"""IVF index: the k-means fixed-point laws, exactness with every list probed, recall with ten."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.operators import ivf
from cartwise.operators.neighbors import customer_knn, product_neighbors


def _vectors(spark, sf_dir, table, key):
    return (spark.read.parquet(f"{sf_dir}/{table}.parquet")
            .select(key, F.col("embedding").alias("vec")).where(F.size("vec") == 128))


def test_partition_is_a_kmeans_fixed_point(spark, sf_dir):
    vecs = _vectors(spark, sf_dir, "product_embeddings", "product_id")
    index = ivf.build_index(vecs, "product_id", lists=20)
    rows = {r.product_id: np.array(r.vec, dtype=np.float64) for r in vecs.collect()}
    cents = {r.list_id: np.array(r.vec) for r in index.centroids.collect()}
    members = {}
    for r in index.assignments.collect():
        members.setdefault(r.list_id, []).append(r.product_id)
        d = {lid: np.linalg.norm(rows[r.product_id] - c) for lid, c in cents.items()}
        best = min(d.values())
        assert d[r.list_id] <= best + 1e-6
        assert r.centroid_distance == pytest.approx(d[r.list_id], abs=1e-6)
    for lid, ids in members.items():
        assert np.allclose(cents[lid], np.mean([rows[i] for i in ids], axis=0), atol=1e-9)
    assert len(index.assignments.collect()) == len(rows)


def test_all_lists_probed_equals_exact(spark, sf_dir):
    vecs = _vectors(spark, sf_dir, "product_embeddings", "product_id")
    index = ivf.build_index(vecs, "product_id", lists=20)
    got = ivf.search(index, vecs, vecs.select(F.col("product_id").alias("query_id"), "vec"), 10, probes=20)
    exact = product_neighbors(spark.read.parquet(f"{sf_dir}/product_embeddings.parquet")
                              .where(F.size("embedding") == 128), 10)
    cols = ["query_id", "rank", "product_id"]
    assert sorted(got.select(*cols).collect()) == sorted(exact.select(*cols).collect())


def _recall(approx, exact, key):
    truth, found = {}, {}
    for r in exact.collect():
        truth.setdefault(r.query_id, set()).add(r[key])
    for r in approx.collect():
        found.setdefault(r.query_id, set()).add(r[key])
    return np.mean([len(found.get(q, set()) & t) / len(t) for q, t in truth.items()])


def test_ten_probes_recall(spark, sf_dir):
    pe = spark.read.parquet(f"{sf_dir}/product_embeddings.parquet")
    approx = ivf.ivf_knn(pe, probes=10)
    exact = product_neighbors(pe.where(F.size("embedding") == 128), 10)
    assert _recall(approx, exact, "product_id") >= 0.9
    ce = spark.read.parquet(f"{sf_dir}/customer_embeddings.parquet")
    approx_c = ivf.ivf_customer_knn(ce, probes=10)
    exact_c = customer_knn(ce.where(F.size("embedding") == 128), 20)
    assert _recall(approx_c, exact_c, "customer_id") >= 0.9
    assert approx_c.where(F.col("query_id") == F.col("customer_id")).count() == 0


def test_index_job_assigns_every_full_length_vector_once(spark, sf_dir):
    from cartwise.plans import jobs
    rows = jobs.ivf_index_build(spark, sf_dir).collect()
    pe = spark.read.parquet(f"{sf_dir}/product_embeddings.parquet").where(F.size("embedding") == 128)
    assert sorted(r.product_id for r in rows) == sorted(r.product_id for r in pe.select("product_id").collect())
    assert all(0 <= r.list_id < 100 and r.centroid_distance >= 0 for r in rows)


def _check_fixed_point(rows, vectors):
    ids = sorted(rows)
    lists = np.array([rows[i][0] for i in ids])
    points = np.array([vectors[i] for i in ids], float)
    used = np.unique(lists)
    centroids = np.array([points[lists == k].mean(axis=0) for k in used])
    distances = np.sqrt(np.maximum(((points[:, None] - centroids[None]) ** 2).sum(axis=2), 0))
    own = distances[np.arange(len(ids)), np.searchsorted(used, lists)]
    assert (own <= distances.min(axis=1) + 1e-6).all()
    assert np.allclose(own, [rows[i][1] for i in ids], atol=1e-6)


def test_update_keeps_the_index_a_fixed_point(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((8, 16))
    old = {k: (centres[k % 8] + rng.standard_normal(16) * 0.3).tolist() for k in range(300)}
    # New items near two of the centres, and one indexed item that moves.
    new = {k: (centres[k % 2] + 0.5 + rng.standard_normal(16) * 0.3).tolist() for k in range(300, 360)} | {5: centres[0].tolist()}
    schema = "item long, vec array<double>"
    vectors, batch = (spark.createDataFrame(sorted(v.items()), schema) for v in (old, new))
    index = ivf.build_index(vectors, "item", lists=10, dim=16)

    def listed(index):
        return {r.item: (r.list_id, r.centroid_distance) for r in index.assignments.collect()}

    updated = ivf.update_index(index, vectors, batch)
    assert set(listed(updated)) == set(old) | set(new)
    _check_fixed_point(listed(updated), old | new)
    both = spark.createDataFrame(sorted((old | new).items()), schema)
    again = listed(ivf.update_index(updated, both, batch))
    assert {k: v[0] for k, v in again.items()} == {k: v[0] for k, v in listed(updated).items()}
    assert listed(ivf.update_index(index, vectors, batch.limit(0))) == listed(index)


def test_new_products_are_indexed_without_losing_any(spark, sf_dir):
    from cartwise.plans import jobs
    rows = jobs.ivf_index_update(spark, sf_dir).collect()
    products = {r.product_id for r in spark.read.parquet(f"{sf_dir}/products.parquet").select("product_id").collect()}
    stored = {r.product_id for r in spark.read.parquet(f"{sf_dir}/product_embeddings.parquet").collect() if len(r.embedding) == 128}
    assert {r.product_id for r in rows} == products | stored and len(rows) == len(products | stored)
    assert {r.product_id for r in rows if r.previous_list_id is not None} == stored
