"""Write-side jobs: results against DuckDB, publish rules and the registry."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cartwise.operators import analytics as A
from cartwise.operators import quality as Q
from cartwise.plans import jobs, maintenance as M
from cartwise.sources.store import Store
from oracle import assert_same, duck

CASES = [
    (jobs.customer_features, A.CUSTOMER_FEATURES_SQL),
    (jobs.constraint_violations, Q.CONSTRAINT_VIOLATIONS_SQL),
    (jobs.ingest_snapshot, Q.INGEST_SNAPSHOT_SQL),
    (jobs.cascade_delete_customers, M.CASCADE_DELETE_CUSTOMERS_SQL),
    (jobs.cascade_delete_products, M.CASCADE_DELETE_PRODUCTS_SQL),
    (jobs.merge_duplicate_accounts, M.MERGE_DUPLICATE_ACCOUNTS_SQL),
    (jobs.cohort_retention, A.COHORT_RETENTION_SQL),
    (jobs.cascade_delete_model_version, M.CASCADE_DELETE_MODEL_VERSION_SQL),
    (jobs.upsert_product_embeddings, M.UPSERT_PRODUCT_EMBEDDINGS_SQL),
    (jobs.upsert_customer_embeddings, M.UPSERT_CUSTOMER_EMBEDDINGS_SQL),
    (jobs.retrain_models, M.RETRAIN_MODELS_SQL),
    (jobs.materialize_recommendations, M.MATERIALIZE_RECOMMENDATIONS_SQL),
    (jobs.invalidate_recommendations, M.INVALIDATE_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_log_model_version_appends_one_row(spark, sf_dir):
    registry = {r.id: r for r in jobs.log_model_version(spark, sf_dir).collect()}
    before = spark.read.parquet(f"{sf_dir}/model_versions.parquet").count()
    assert len(registry) == before + 1
    new = registry[max(registry)]
    assert new.dimension == 128 and new.name == "hybrid_recommender"
    assert json.loads(new.params) == {"test": "param"}
    assert set(json.loads(new.metrics)) == {"buyers", "sold_products", "pairs", "sparsity"}


def test_bad_dimension_appends_nothing(spark, sf_dir, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    registry = spark.read.parquet(f"{sf_dir}/model_versions.parquet")
    with pytest.raises(ValueError):
        M.log_model_version(store, registry, "x", 0)
    assert store.current()["tables"] == {}


def test_empty_settings_are_null(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    registry = spark.createDataFrame([], M.MODEL_VERSIONS)
    out = M.log_model_version(store, registry, "first", 64, params={}, metrics={}).collect()
    assert len(out) == 1 and out[0].id == 1 and out[0].params is None and out[0].metrics is None


def test_publish_is_all_or_nothing_and_numbered(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    a = store.write("t", spark.range(3))
    assert store.current()["tables"] == {}
    assert store.publish({"t": a}) == 1
    b = store.write("t", spark.range(5))
    assert store.read("t").count() == 3
    store.publish({"t": b, "u": a})
    assert store.read("t").count() == 5 and store.read("u").count() == 3


def test_retraining_stopped_before_publishing_completes_on_a_rerun(spark, sf_dir, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path / "store"))
    tables = [spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("products", "purchases", "model_versions")]
    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            M.retrain_models(store, *tables)
    assert store.current()["tables"] == {}
    version = M.retrain_models(store, *tables).first().model_version_id
    assert store.read("model_versions").agg(F.max("id")).first()[0] == version
    assert {"product_embeddings", "customer_embeddings", "recommendations"} <= set(store.current()["tables"])
    with pytest.raises(FileExistsError):
        M.retrain_models(store, *tables)


def test_upsert_twice_is_the_same(spark, sf_dir, tmp_path):
    shop_vectors = spark.read.parquet(f"{sf_dir}/product_embeddings.parquet")
    new = shop_vectors.limit(5).withColumn("embedding", F.transform("embedding", lambda x: x * 0))
    store = Store(spark, str(tmp_path / "store"))
    once = M.upsert_product_embeddings(store, shop_vectors, new, 9)
    twice = M.upsert_product_embeddings(store, once, new, 9)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_materialize_keeps_fresh_lists(spark, sf_dir, tmp_path):
    import datetime as dt
    store = Store(spark, str(tmp_path / "store"))
    tables = jobs._tables(spark, sf_dir)
    first = M.materialize_recommendations(store, tables, "popular", 3, dt.datetime(2025, 10, 1))
    again = M.materialize_recommendations(store, tables, "popular", 3, dt.datetime(2025, 10, 1, 0, 1))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    later = M.materialize_recommendations(store, tables, "popular", 3, dt.datetime(2025, 10, 1, 1))
    assert {r.created_at for r in later.collect()} == {dt.datetime(2025, 10, 1, 1)}
    assert M.invalidate_recommendations(store).count() == 0


@pytest.mark.parametrize("strategy", ["cf", "content", "hybrid"])
def test_only_customers_with_expired_lists_are_scored(spark, sf_dir, tmp_path, monkeypatch, strategy):
    import datetime as dt
    store = Store(spark, str(tmp_path / "store"))
    tables = jobs._tables(spark, sf_dir)
    first = M.materialize_recommendations(store, tables, strategy, 5)
    buyer = tables.content.join(tables.cf, "customer_id").agg(F.min("customer_id")).first()[0]
    aged = F.when(F.col("customer_id") == buyer, F.lit(dt.datetime(2025, 9, 1))).otherwise(F.col("expires_at"))
    store.publish({"recommendations": store.write("recommendations", first.withColumn("expires_at", aged))})
    scored = []
    for_customers = type(tables).for_customers

    def spy(self, customers):
        scored.append(for_customers(self, customers))
        return scored[-1]

    monkeypatch.setattr(type(tables), "for_customers", spy)
    again = M.materialize_recommendations(store, tables, strategy, 5)

    def rounded(rows):
        return sorted((r.customer_id, r.rank, r.product_id, round(r.score, 6), r.reason, r.expires_at) for r in rows.collect())

    assert rounded(again) == rounded(first)
    for scores in {"cf": [scored[0].cf], "content": [scored[0].content], "hybrid": [scored[0].cf, scored[0].content]}[strategy]:
        assert [row[0] for row in scores.select("customer_id").distinct().collect()] == [buyer]


def test_append_rows_fills_defaults_and_ids(spark, tmp_path):
    import datetime as dt
    from cartwise.sources import schemas
    store = Store(spark, str(tmp_path / "store"))
    existing = spark.createDataFrame([(7, "a@example.com", "A", None, None, True)], schemas.CUSTOMERS)
    # made-up accounts for the test
    rows = spark.createDataFrame([(None, "b@example.com", "B"), (None, "c@example.com", "C"),
                                  (20, "d@example.com", "D")], "customer_id bigint, email string, name string")
    out = {r.customer_id: r for r in M.append_rows(store, "customers", existing, rows,
                                                   dt.datetime(2025, 1, 1)).collect()}
    # New ids start above the stored id 7 and the given id 20, so none is given out twice.
    assert sorted(out) == [7, 20, 21, 22]
    assert {out[21].email, out[22].email} == {"b@example.com", "c@example.com"}
    assert out[21].is_active is True and out[20].created_at == dt.datetime(2025, 1, 1)
    with pytest.raises(ValueError):
        M.append_rows(store, "customers", existing, rows.withColumn("customer_id", F.lit(7).cast("long")))
