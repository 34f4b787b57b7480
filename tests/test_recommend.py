"""Recommenders against brute-force DuckDB, plus the list rules."""

import os

import numpy as np
import pytest

from cartwise.operators import recommend as R
from cartwise.plans import jobs
from oracle import assert_same, duck

CASES = [
    (jobs.cf_scores, R.CF_SCORES_SQL),
    (jobs.exclude_purchased, R.EXCLUDE_PURCHASED_SQL),
    (jobs.popular_fallback, R.POPULAR_FALLBACK_SQL),
    (jobs.popular_backfill, R.POPULAR_BACKFILL_SQL),
    (jobs.recommend_popular, R.RECOMMEND_POPULAR_SQL),
    (jobs.enrich_recommendations, R.ENRICH_RECOMMENDATIONS_SQL),
    (jobs.recommend_cf, R.RECOMMEND_CF_SQL),
    (jobs.recommend_content, R.RECOMMEND_CONTENT_SQL),
    (jobs.recommend_hybrid, R.RECOMMEND_HYBRID_SQL),
    (jobs.recommend_default, R.RECOMMEND_SQL),
    (jobs.compare_strategies, R.COMPARE_STRATEGIES_SQL),
    (jobs.product_page_recommendations, R.PRODUCT_PAGE_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_weights_are_checked():
    R.check_weights(0.7, 0.3)
    with pytest.raises(ValueError):
        R.check_weights(0.7, 0.4)
    with pytest.raises(ValueError):
        R.check_weights(1.2, -0.2)


def test_request_is_checked():
    with pytest.raises(ValueError):
        R.check_request("best", 5)
    with pytest.raises(ValueError):
        R.check_request("cf", 21)


def test_ivf_neighbours_for_cf_agree_with_exact_when_every_list_is_probed(spark, sf_dir):
    from cartwise.sources.tables import Shop
    shop = Shop(spark, sf_dir)
    vectors = shop.customer_embeddings.where("size(embedding) = 128")
    exact = R.cf_scores(vectors, shop.purchases)
    approx = R.cf_scores(vectors, shop.purchases, neighbor_search="ivf", probes=20, lists=20)
    a = {(r.customer_id, r.product_id): r.score for r in exact.collect()}
    b = {(r.customer_id, r.product_id): r.score for r in approx.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-6 for k in a)


def test_results_do_not_depend_on_partition_count(spark, sf_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in jobs.recommend_hybrid(spark, sf_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in jobs.recommend_hybrid(spark, sf_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r[:3] + r[4:] for r in one] == [r[:3] + r[4:] for r in many]
    assert all(abs(x[3] - y[3]) < 1e-9 for x, y in zip(one, many))


def test_heavy_buyers_get_exact_content_scores(spark):
    # made-up vectors: customer 1 owns all but a few products, customer 2 a cluster, customer 3 one product
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(80, 3)) * 0.3
    near = np.argsort(((vectors - vectors[0]) ** 2).sum(1))[:12].tolist()
    owned = {1: set(range(76)), 2: set(near), 3: {5}}
    products = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "product_id bigint, embedding array<double>")
    purchases = spark.createDataFrame([(c, p) for c, ps in owned.items() for p in ps], "customer_id bigint, product_id bigint")
    expected = {}
    for customer, bought in owned.items():
        for seed in bought:
            distance = np.sqrt(((vectors - vectors[seed]) ** 2).sum(1))
            free = [p for p in np.argsort(distance).tolist() if p not in bought][:3]
            for p in free:
                if 1 - distance[p] / 2 >= 0.1:
                    expected[customer, p] = expected.get((customer, p), 0) + 1 - distance[p] / 2
    found = R.content_scores(purchases, products, per_seed=3, slack=1)
    assert {(r.customer_id, r.product_id): r.score for r in found.collect()} == pytest.approx(expected)


def test_long_and_short_purchase_lists_score_alike(spark, monkeypatch):
    """Comparing with a customer's list of products equals comparing candidate by candidate."""
    rng = np.random.default_rng(5)
    products = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 3)) * 0.3)],
                                     "product_id bigint, embedding array<double>")
    purchases = spark.createDataFrame([(c, int(p)) for c in range(6) for p in rng.choice(60, 4 + 8 * c)],
                                      "customer_id bigint, product_id bigint")
    found = []
    for most in (0, 12, 1000):
        monkeypatch.setattr(R, "OWN_PRODUCTS", most)
        scores = R.content_scores(purchases, products, per_seed=4, slack=2).collect()
        found.append({(r.customer_id, r.product_id): r.score for r in scores})
    assert found[0] and found[1] == pytest.approx(found[0]) and found[2] == pytest.approx(found[0])
