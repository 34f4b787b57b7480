"""A hand-computed shop: five customers (one without purchases), six products (one unsold)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwise.operators import analytics as A
from cartwise.operators import customer_vectors as V
from cartwise.operators import neighbors as N
from cartwise.operators import purchases as P
from cartwise.operators import recommend as R
from cartwise.sources import schemas

AS_OF = dt.datetime(2024, 3, 10)


@pytest.fixture(scope="module")
def shop(spark):
    products = spark.createDataFrame(
        [(i, f"P{i}", cat, Decimal("10.00"), None, None, 1, None, None)
         for i, cat in [(1, "A"), (2, "A"), (3, "B"), (4, "B"), (5, "C"), (6, "C")]], schemas.PRODUCTS)
    customers = spark.createDataFrame(
        [(i, f"c{i}@example.com", f"C{i}", None, None, True) for i in range(1, 6)], schemas.CUSTOMERS)
    rows = [(1, 1, 1, 2, "2024-01-01", "20.00"), (2, 1, 2, 1, "2024-03-01", "20.00"),
            (3, 2, 1, 1, "2024-01-15", "10.00"), (4, 2, 3, 2, "2024-01-20", "60.00"),
            (5, 3, 2, 1, "2023-09-02", "20.00"), (6, 3, 3, 1, "2023-10-01", "30.00"),
            (7, 3, 4, 3, "2023-12-01", "15.00"), (8, 4, 5, 1, "2024-02-09", "8.00")]
    purchases = spark.createDataFrame(
        [(a, b, c, d, dt.datetime.fromisoformat(e), Decimal(f)) for a, b, c, d, e, f in rows], schemas.PURCHASES)
    return products, customers, purchases


def test_features_and_status(shop):
    products, customers, purchases = shop
    got = {r.customer_id: r for r in A.customer_analytics(customers, products, purchases, AS_OF).collect()}
    expected = {
        1: (2, "40.00", "20.00", "A", "1.00", "Active"),
        2: (2, "70.00", "35.00", "A", "2.00", "At Risk"),
        3: (3, "65.00", "21.67", "B", "1.00", "Inactive"),
        4: (1, "8.00", "8.00", "C", "1.00", "At Risk"),
        5: (0, "0.00", "0.00", None, "0.00", "Inactive"),
    }
    for cid, (n, spent, mean, fav, freq, status) in expected.items():
        r = got[cid]
        assert (r.total_purchases, r.total_spent, r.avg_order_value, r.favorite_category,
                r.purchase_frequency, r.customer_status) == (n, Decimal(spent), Decimal(mean), fav, Decimal(freq),
                                                             status)


def _purchase_space(purchases):
    """Dense purchase-space vectors over the sold products, as stored customer vectors."""
    long_form = V.purchase_embeddings_cf(purchases)
    cols = P.user_item_matrix(purchases).select("product_id", "col_index").distinct()
    width = cols.count()
    cells = long_form.join(cols, "product_id").groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("col_index", "weight"))).alias("m"))
    return cells.select("customer_id", F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.coalesce(F.try_element_at("m", i.cast("long")), F.lit(0.0))).cast("array<float>")
        .alias("embedding"), F.lit(1).cast("long").alias("model_version_id"))


def test_purchase_space_neighbours_and_cf_list(shop):
    products, customers, purchases = shop
    vectors = _purchase_space(purchases)
    knn = {r.customer_id: r.distance for r in N.customer_knn(vectors).where("query_id = 1").collect()}
    assert knn == pytest.approx({2: 1.095445, 3: 1.315416, 4: 1.414214}, abs=1e-6)
    lists = R.recommend_cf(customers, vectors, purchases, products, top_n=5)
    c1 = [(r.product_id, r.score, r.reason) for r in lists.where("customer_id = 1").orderBy("rank").collect()]
    assert [p for p, _, _ in c1] == [3, 4, 5]
    assert [s for _, s, _ in c1] == pytest.approx([2.583715, 2.278914, 0.706607], abs=2e-5)
    assert {why for _, _, why in c1} == {"customers_like_you"}
    c5 = R.recommend_cf(customers, vectors, purchases, products, top_n=2).where("customer_id = 5").orderBy("rank")
    assert [(r.product_id, r.score, r.reason) for r in c5.collect()] == [(1, 2.0, "popular"), (2, 2.0, "popular")]
    pop = R.recommend_popular(customers, purchases, 2).where("customer_id = 5").orderBy("rank")
    assert [(r.product_id, r.score) for r in pop.collect()] == [(1, 0.02), (2, 0.02)]


def test_summaries(shop):
    products, customers, purchases = shop
    stats = A.matrix_stats(purchases).first()
    assert stats.sparsity == pytest.approx(0.6)
    m = A.dataset_metrics(products, customers, purchases, spark_registry(purchases)).first()
    assert m.avg_purchases_per_customer == Decimal("1.60") and m.matrix_sparsity == Decimal("0.6000")


def spark_registry(df):
    return df.sparkSession.createDataFrame([], schemas.MODEL_VERSIONS)
