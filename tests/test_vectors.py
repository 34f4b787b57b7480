"""Text and customer vectors against DuckDB, hand-computed values and their laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cartwise.operators import customer_vectors as V
from cartwise.plans import jobs


PRODUCT_COLS = ("product_id bigint, name string, category string, price decimal(10,2), description string, "
                "image_url string, stock_quantity int, created_at timestamp_ntz, updated_at timestamp_ntz")


def _products(spark, rows):
    full = [(pid, name, cat, None, desc, None, None, None, None) for pid, name, cat, desc in rows]
    return spark.createDataFrame(full, PRODUCT_COLS)


def test_preference_weights_and_norms(spark):
    """Quantity weighting changes the mean; norms are 1 or 0; unknown-vector products are skipped."""
    emb = spark.createDataFrame(
        [(1, [1.0, 0.0], 7, None), (2, [0.0, 1.0], 7, None), (3, [0.0, 0.0], 7, None), (4, [1.0, 1.0], 6, None)],
        "product_id bigint, embedding array<float>, model_version_id bigint, created_at timestamp")
    purchases = spark.createDataFrame(
        [(1, 10, 1, 3, None, None), (2, 10, 2, 1, None, None), (3, 11, 3, 1, None, None),
         (4, 12, 4, 1, None, None), (4, 12, 4, 1, None, None)],  # purchase 4 is an exact copy
        "purchase_id bigint, customer_id bigint, product_id bigint, quantity int, purchase_date timestamp_ntz, "
        "total_amount decimal(10,2)")
    plain = {r.customer_id: r.embedding for r in V.preference_embeddings(purchases, emb).collect()}
    weighted = {r.customer_id: r.embedding
                for r in V.preference_embeddings(purchases, emb, weight_by_quantity=True).collect()}
    assert plain[10] == pytest.approx([math.sqrt(0.5), math.sqrt(0.5)])
    assert weighted[10] == pytest.approx([3 / math.sqrt(10), 1 / math.sqrt(10)])
    assert plain[11] == [0.0, 0.0]
    assert 12 not in plain  # only a product of another version


def test_purchase_space_laws(spark, sf_dir):
    rows = jobs.purchase_embeddings_cf(spark, sf_dir)
    sums = rows.groupBy("customer_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    cut = V.purchase_embeddings_cf(spark.read.parquet(f"{sf_dir}/purchases.parquet"), dim=128)
    assert cut.select("product_id").distinct().count() <= 128


def test_recency_weighting_favours_recent_purchases(spark):
    import datetime as dt
    emb = spark.createDataFrame([(1, [1.0, 0.0], 1, None), (2, [0.0, 1.0], 1, None)],
                                "product_id bigint, embedding array<float>, model_version_id bigint, "
                                "created_at timestamp")
    purchases = spark.createDataFrame(
        [(1, 10, 1, 1, dt.datetime(2025, 9, 30), None), (2, 10, 2, 1, dt.datetime(2025, 3, 1), None),
         (3, 10, 2, 1, None, None)],
        "purchase_id bigint, customer_id bigint, product_id bigint, quantity int, purchase_date timestamp_ntz, "
        "total_amount decimal(10,2)")
    vec = V.recency_weighted_preference_embeddings(purchases, emb).first().embedding
    assert vec[0] > vec[1] > 0
    assert sum(x * x for x in vec) == pytest.approx(1.0)


def test_recency_weighted_laws_on_the_shop_tables(spark, sf_dir):
    rows = jobs.recency_weighted_preference_embeddings(spark, sf_dir).collect()
    lengths = {r.model_version_id: None for r in rows}
    stored = spark.read.parquet(f"{sf_dir}/product_embeddings.parquet")
    for version in lengths:
        lengths[version] = stored.where(F.col("model_version_id") == version).select(
            F.size("embedding")).distinct().collect()[0][0]
    assert rows
    for r in rows:
        norm = sum(x * x for x in r.embedding)
        assert abs(norm - 1.0) < 1e-9 or norm == 0.0
        assert len(r.embedding) == lengths[r.model_version_id]
