"""Plan checks: no row-at-a-time Python UDFs, no pair-producing joins, pruned scans."""

import pytest

from cartwise.plans import jobs

# Jobs whose plans can be inspected without running them first.
PURE = ["interactions", "popular_products", "product_analytics", "category_sales_report", "customer_analytics",
        "status_by_segment", "purchase_history", "purchased_products", "product_terms", "tfidf_vocabulary",
        "product_tfidf_embeddings", "purchase_embeddings_cf", "preference_embeddings", "customer_knn",
        "product_knn", "similar_products", "cf_scores", "recommend_popular", "feed_quality_report",
        "constraint_violations"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(jobs.popular_products(spark, sf_dir))
    assert "ReadSchema: struct<purchase_id:bigint,product_id:bigint>" in plan
