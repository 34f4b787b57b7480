"""One job per report or model table.

Each job takes a session and the folder holding the shop tables, reads what
it needs with the declared schemas and returns the result as a DataFrame.
Parameters other than the folder take the defaults described in each
operator; call the operators directly for other settings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import (analytics, bought_together as together, catalog, customer_vectors, diversify, evaluation,
                                 explain, factorization, neighbors, purchases as purch, ivf, quality, recommend, repurchase,
                                 standardized_cf, text_vectors)
from cartwise.plans import backtest, daily, maintenance
from cartwise.session import checkpointed, new_run_dir
from cartwise.sources.schemas import PRIMARY_KEYS
from cartwise.sources.store import Store
from cartwise.sources.tables import Shop
from cartwise.streaming import feed


# ------------------------------------------------------------ purchase tables

def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return purch.interactions(Shop(spark, data_dir).purchases)


def purchase_count_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    return purch.purchase_count_vector(Shop(spark, data_dir).purchases)


def purchased_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return purch.purchased_product_ids(Shop(spark, data_dir).purchases)


def customers_with_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purch.customers_with_purchases(Shop(spark, data_dir).purchases)


def user_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return purch.user_item_matrix(Shop(spark, data_dir).purchases)


# ------------------------------------------------------------------- reports

def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.popular_products(Shop(spark, data_dir).purchases)


def popular_products_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return analytics.popular_products_revenue(shop.products, shop.purchases)


def product_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return analytics.product_analytics(shop.products, shop.purchases)


def category_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return analytics.category_sales_report(shop.products, shop.purchases)


def predict_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return repurchase.predict_repurchase(shop.customers, shop.purchases)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cohort_retention(Shop(spark, data_dir).purchases)


def products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.products_per_category(Shop(spark, data_dir).products)


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_categories(Shop(spark, data_dir).products)


def top_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return analytics.top_product_names(shop.products, shop.purchases)


def favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return analytics.favorite_category(shop.products, shop.purchases)


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.purchase_frequency(Shop(spark, data_dir).purchases)


def customer_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return analytics.customer_analytics(shop.customers, shop.products, shop.purchases)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_segments(Shop(spark, data_dir).purchases)


def status_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return analytics.status_by_segment(shop.customers, shop.products, shop.purchases)


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.matrix_stats(Shop(spark, data_dir).purchases)


def embedding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return analytics.embedding_counts(shop.product_embeddings, shop.customer_embeddings, shop.model_versions)


def dataset_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return analytics.dataset_metrics(shop.products, shop.customers, shop.purchases, shop.model_versions)


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return analytics.cold_start_report(shop.customers, shop.products, shop.purchases,
                                       shop.customer_embeddings, shop.product_embeddings)


# ------------------------------------------------------------------- lookups
# Id sets come from the purchase feed: the products and customers the newest
# purchases touch are the ones a page or a refresh needs.

def list_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.list_products(Shop(spark, data_dir).products, category="Electronics")


def products_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return catalog.products_by_id(shop.products, catalog.requested_ids(shop.purchase_feed, "product_id"))


def customers_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return catalog.customers_by_id(shop.customers, catalog.requested_ids(shop.purchase_feed, "customer_id"))


def product_embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return catalog.product_embedding_lookup(shop.product_embeddings,
                                            catalog.requested_ids(shop.purchase_feed, "product_id"))


def customer_embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return catalog.customer_embedding_lookup(shop.customer_embeddings,
                                             catalog.requested_ids(shop.purchase_feed, "customer_id"))


def product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.product_text(Shop(spark, data_dir).products)


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return catalog.purchase_history(shop.purchases, shop.products)


def purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return catalog.purchased_products(shop.purchases, shop.products)


def purchase_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return catalog.purchase_embeddings(shop.purchases, shop.product_embeddings)


# -------------------------------------------------------- neighbour searches

def customer_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.customer_knn(Shop(spark, data_dir).customer_embeddings)


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.similar_customers(Shop(spark, data_dir).customer_embeddings)


def product_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return neighbors.product_knn(shop.customer_embeddings, shop.product_embeddings, shop.purchases)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return neighbors.similar_products(shop.product_embeddings, shop.products)


def neighbor_product_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return neighbors.neighbor_product_quantities(shop.customer_embeddings, shop.purchases)


# ------------------------------------------------------------- recommenders

def _tables(spark: SparkSession, data_dir: str, materialize: bool = True) -> recommend.ScoreTables:
    shop = Shop(spark, data_dir)
    return recommend.ScoreTables(shop.customers, shop.customer_embeddings, shop.purchases,
                                 shop.product_embeddings, shop.products, materialize=materialize)


def cf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return recommend.cf_scores(shop.customer_embeddings, shop.purchases)


def exclude_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates: every customer paired with the ten best sellers."""
    shop = Shop(spark, data_dir)
    pop = recommend.popular_list(shop.purchases, 10)
    candidates = recommend.for_each_customer(shop.customers, pop, 10, F.lit(0.0))
    return recommend.exclude_purchased(candidates.select("customer_id", "product_id"), shop.purchases)


def popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    scores = recommend.cf_scores(shop.customer_embeddings, shop.purchases, top=1)
    return recommend.popular_fallback(shop.customers, scores, shop.purchases)


def popular_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    scores = checkpointed(recommend.cf_scores(shop.customer_embeddings, shop.purchases, top=5))
    return recommend.popular_backfill(scores, shop.purchases)


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return recommend.recommend_popular(shop.customers, shop.purchases)


def enrich_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriches the best-seller lists, standing in for any recommendation table."""
    shop = Shop(spark, data_dir)
    return recommend.enrich_recommendations(recommend.recommend_popular(shop.customers, shop.purchases),
                                            shop.products)


def recommend_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).cf_lists(5)


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).content_lists(5)


def recommend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_hybrid(_tables(spark, data_dir))


def recommend_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entry point with its defaults: hybrid lists of five."""
    return recommend.recommend(_tables(spark, data_dir))


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.compare_strategies(_tables(spark, data_dir, materialize=True))


def diversified_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for each customer, chosen for variety from the twenty best of the hybrid strategy."""
    tables = _tables(spark, data_dir)
    return diversify.diversified(tables.lists("hybrid", 20), tables.product_embeddings)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.explain_recommendations(_tables(spark, data_dir))


def product_page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.product_page_recommendations(_tables(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return together.bought_together(shop.products, shop.purchases)


def matrix_factorization_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return factorization.matrix_factorization_recommend(shop.customers, shop.purchases)


# ------------------------------------------------------------------- vectors

def product_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_vectors.product_terms(Shop(spark, data_dir).products)


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_vectors.tfidf_vocabulary(Shop(spark, data_dir).products)


def product_tfidf_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of a training that is not registered yet, so no version is stamped."""
    return text_vectors.product_tfidf_embeddings(Shop(spark, data_dir).products)


def purchase_embeddings_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_vectors.purchase_embeddings_cf(Shop(spark, data_dir).purchases)


def preference_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return customer_vectors.preference_embeddings(shop.purchases, shop.product_embeddings)


def customer_vector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return customer_vectors.customer_vector_drift(shop.customer_embeddings, shop.purchases, shop.product_embeddings)


def recency_weighted_preference_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return customer_vectors.recency_weighted_preference_embeddings(shop.purchases, shop.product_embeddings)


# ------------------------------------------------------------ purchase feed

def _feed_pipeline(spark: SparkSession, data_dir: str, job: str, follow: tuple[str, ...]) -> feed.FeedPipeline:
    shop = Shop(spark, data_dir)
    pipeline = feed.FeedPipeline(spark, new_run_dir(spark, job), shop.purchases, shop.customers, shop.products,
                                 shop.product_embeddings, shop.customer_embeddings, follow=follow)
    pipeline.run(data_dir, pattern="purchase_feed.parquet")
    return pipeline


def _table_after_feed(spark: SparkSession, data_dir: str, name: str, follow: tuple[str, ...]) -> DataFrame:
    """One of the tables that the stream leaves behind."""
    store = _store(spark, f"{name}_after_feed")
    _feed_pipeline(spark, data_dir, name, follow).publish(store)
    return store.read(name)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return feed.feed_quality_report(feed.read_feed(spark, data_dir, "purchase_feed.parquet"), shop.purchases,
                                    shop.customers, shop.products)


def stream_purchase_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_after_feed(spark, data_dir, "purchases", ())


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_after_feed(spark, data_dir, "customer_features", ("features",))


def stream_customer_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics at the end of the feed (2026-01-01) from the stream-kept features."""
    features = stream_customer_features(spark, data_dir)
    return analytics.analytics_from_features(Shop(spark, data_dir).customers, features,
                                             dt.datetime(2026, 1, 1))


def stream_customer_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_after_feed(spark, data_dir, "customer_embeddings", ("vectors",))


def stream_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed_pipeline(spark, data_dir, "stream_popular_products", ("counts",)).popular_after()


# ------------------------------------------------------ maintenance jobs
# Each run writes into a fresh store below the shared checkpoint folder.

def _store(spark: SparkSession, job: str) -> Store:
    return Store(spark, new_run_dir(spark, job))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return maintenance.rebuild_customer_features(_store(spark, "customer_features"), shop.customers, shop.products,
                                                 shop.purchases, dt.datetime(2025, 10, 1))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return quality.constraint_violations({name: shop.table(name) for name in PRIMARY_KEYS})


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return maintenance.ingest_snapshot(_store(spark, "ingest_snapshot"), shop.products, shop.customers,
                                       shop.purchases)


def cascade_delete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes the accounts marked inactive (NULL is not inactive)."""
    shop = Shop(spark, data_dir)
    keys = shop.customers.where(F.col("is_active") == F.lit(False)).select("customer_id")
    return maintenance.cascade_delete_customers(_store(spark, "cascade_delete_customers"), keys, shop.customers,
                                                shop.purchases, shop.customer_embeddings)


def cascade_delete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes the products that are out of stock (NULL is not out of stock)."""
    shop = Shop(spark, data_dir)
    keys = shop.products.where("stock_quantity = 0").select("product_id")
    return maintenance.cascade_delete_products(_store(spark, "cascade_delete_products"), keys, shop.products,
                                               shop.purchases, shop.product_embeddings)


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return maintenance.merge_duplicate_accounts(_store(spark, "merge_duplicate_accounts"), shop.customers,
                                                shop.purchases, shop.customer_embeddings)


def cascade_delete_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes model version 3 and its vectors."""
    shop = Shop(spark, data_dir)
    return maintenance.cascade_delete_model_version(_store(spark, "cascade_delete_model_version"), 3,
                                                    shop.model_versions, shop.product_embeddings,
                                                    shop.customer_embeddings)


def upsert_product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    version = maintenance.next_version(shop.model_versions)
    return maintenance.upsert_product_embeddings(_store(spark, "upsert_product_embeddings"),
                                                 shop.product_embeddings,
                                                 text_vectors.product_tfidf_embeddings(shop.products), version)


def upsert_customer_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    version = maintenance.next_version(shop.model_versions)
    new = maintenance.preference_for_upsert(shop.purchases, shop.product_embeddings)
    return maintenance.upsert_customer_embeddings(_store(spark, "upsert_customer_embeddings"),
                                                  shop.customer_embeddings, new, version)


def log_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers a version with the interaction-matrix figures as its metrics."""
    shop = Shop(spark, data_dir)
    return maintenance.log_model_version(_store(spark, "log_model_version"), shop.model_versions,
                                         "hybrid_recommender", 128, {"test": "param"},
                                         analytics.matrix_stats(shop.purchases))


def retrain_models(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return maintenance.retrain_models(_store(spark, "retrain_models"), shop.products, shop.purchases,
                                      shop.model_versions)


def daily_recommendation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes in the whole purchase feed, retrains and lists five products for every customer."""
    shop = Shop(spark, data_dir)
    return daily.daily_recommendation_refresh(_store(spark, "daily_recommendation_refresh"), shop.products, shop.customers,
                                              shop.purchases, shop.model_versions, data_dir, "purchase_feed.parquet")


def materialize_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills an empty store with hybrid lists of five."""
    return maintenance.materialize_recommendations(_store(spark, "materialize_recommendations"),
                                                   _tables(spark, data_dir))


def invalidate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores best-seller lists, then drops those of the customers in the purchase feed."""
    shop = Shop(spark, data_dir)
    store = _store(spark, "invalidate_recommendations")
    maintenance.materialize_recommendations(store, _tables(spark, data_dir), "popular", 5)
    return maintenance.invalidate_recommendations(store, catalog.requested_ids(shop.purchase_feed, "customer_id"))


# ------------------------------------------------------------- evaluation

def _accepted_new(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return feed.accepted_new_purchases(feed.read_feed(spark, data_dir, "purchase_feed.parquet"), shop.purchases,
                                       shop.customers, shop.products)


def retrain_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    history = evaluation.purchases_with_new(shop.purchases, _accepted_new(spark, data_dir))
    return evaluation.retrain_signal(shop.model_versions, history)


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-seller lists of five, scored against the purchases that arrived after the snapshot."""
    lists = _tables(spark, data_dir).lists("popular", 5)
    return evaluation.evaluate_recommendations(lists, _accepted_new(spark, data_dir), "popular", 5)


def backtest_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists of five of every strategy, measured in each past quarter."""
    shop = Shop(spark, data_dir)
    return backtest.backtest_strategies(shop.customers, shop.products, shop.purchases)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the collaborative lists of five."""
    shop = Shop(spark, data_dir)
    lists = _tables(spark, data_dir).lists("cf", 5)
    return evaluation.recommendation_coverage(lists, shop.customers, shop.products, shop.purchases, "cf", 5)


def recommendation_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spread of the collaborative lists of five."""
    shop = Shop(spark, data_dir)
    lists = _tables(spark, data_dir).lists("cf", 5)
    return evaluation.recommendation_diversity(lists, shop.customers, shop.products, "cf", 5)


# --------------------------------------------------------------- IVF index

def ivf_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return ivf.ivf_index_build(Shop(spark, data_dir).product_embeddings)


def ivf_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes an index of the stored vectors, then takes in the products that have none."""
    shop = Shop(spark, data_dir)
    store = _store(spark, "ivf_index_update")
    vectors = shop.product_embeddings.select("product_id", F.col("embedding").alias("vec")).where(F.size("vec") == 128)
    maintenance.publish_index(store, ivf.build_index(vectors, "product_id"), vectors)
    return maintenance.index_new_products(store, shop.products)


def ivf_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest products per product, probing the ten nearest of 100 lists."""
    return ivf.ivf_knn(Shop(spark, data_dir).product_embeddings, probes=10)


def ivf_customer_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest customers per customer, probing the ten nearest of 100 lists."""
    return ivf.ivf_customer_knn(Shop(spark, data_dir).customer_embeddings, probes=10)


def cosine_cf_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardized_cf.cosine_cf_standardized(Shop(spark, data_dir).purchases)
