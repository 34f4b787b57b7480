"""Products bought together against counts over all pairs."""

import os
import random

import pytest

from cartwise.operators import bought_together as together
from oracle import assert_same, duck


@pytest.mark.parametrize("folder,bulk", [("sf0.01", 500), ("odd", 500), ("sf0.01", 50)])
def test_matches_duckdb(spark, folder, bulk):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    products, purchases = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("products", "purchases"))
    assert_same(together.bought_together(products, purchases, bulk_products=bulk), duck(data_dir), together.BOUGHT_TOGETHER_SQL)


@pytest.mark.parametrize("bulk", [5, 10_000])
def test_customers_who_bought_everything(spark, bulk):
    rng = random.Random(3)
    baskets = {k: set(rng.sample(range(60), rng.randint(1, 4))) for k in range(40)}
    baskets |= {100: set(range(60)), 101: set(range(60)), 102: set(range(0, 60, 2)), 103: set(range(30))}
    products = spark.createDataFrame([(k, f"p{k}", "c", None) for k in range(60)], "product_id long, name string, category string, price decimal(10,2)")
    purchases = spark.createDataFrame([(c, p) for c, items in baskets.items() for p in items], "customer_id long, product_id long")
    found = {}
    for row in together.bought_together(products, purchases, bulk_products=bulk).collect():
        found.setdefault(row.query_id, []).append((row.rank, row.product_id, row.common_buyers))
    buyers = {p: {c for c, items in baskets.items() if p in items} for p in range(60)}
    for query in range(60):
        common = {p: len(buyers[query] & buyers[p]) for p in range(60) if p != query}
        order = sorted((p for p in common if common[p] >= 2),
                       key=lambda p: (-round(common[p] / (len(buyers[query]) * len(buyers[p])) ** 0.5, 9), p))
        assert sorted(found[query]) == [(k + 1, p, common[p]) for k, p in enumerate(order[:5])]
