"""Reports and purchase tables against DuckDB over the same tables."""

import pytest

from cartwise.operators import analytics as A
from cartwise.operators import catalog as C
from cartwise.operators import purchases as P
from cartwise.plans import jobs
from oracle import assert_same, duck

CASES = [
    (jobs.interactions, P.INTERACTIONS_SQL),
    (jobs.purchase_count_vector, P.PURCHASE_COUNT_VECTOR_SQL),
    (jobs.purchased_product_ids, P.PURCHASED_PRODUCT_IDS_SQL),
    (jobs.customers_with_purchases, P.CUSTOMERS_WITH_PURCHASES_SQL),
    (jobs.user_item_matrix, P.USER_ITEM_MATRIX_SQL),
    (jobs.popular_products, A.POPULAR_PRODUCTS_SQL),
    (jobs.popular_products_revenue, A.POPULAR_PRODUCTS_REVENUE_SQL),
    (jobs.product_analytics, A.PRODUCT_ANALYTICS_SQL),
    (jobs.category_sales_report, A.CATEGORY_SALES_REPORT_SQL),
    (jobs.products_per_category, A.PRODUCTS_PER_CATEGORY_SQL),
    (jobs.product_categories, A.PRODUCT_CATEGORIES_SQL),
    (jobs.top_product_names, A.TOP_PRODUCT_NAMES_SQL),
    (jobs.favorite_category, A.FAVORITE_CATEGORY_SQL),
    (jobs.purchase_frequency, A.PURCHASE_FREQUENCY_SQL),
    (jobs.customer_analytics, A.CUSTOMER_ANALYTICS_SQL),
    (jobs.customer_segments, A.CUSTOMER_SEGMENTS_SQL),
    (jobs.status_by_segment, A.STATUS_BY_SEGMENT_SQL),
    (jobs.matrix_stats, A.MATRIX_STATS_SQL),
    (jobs.embedding_counts, A.EMBEDDING_COUNTS_SQL),
    (jobs.dataset_metrics, A.DATASET_METRICS_SQL),
    (jobs.cold_start_report, A.COLD_START_REPORT_SQL),
    (jobs.list_products, C.LIST_PRODUCTS_SQL),
    (jobs.products_by_id, C.PRODUCTS_BY_ID_SQL),
    (jobs.customers_by_id, C.CUSTOMERS_BY_ID_SQL),
    (jobs.product_embedding_lookup, C.PRODUCT_EMBEDDING_LOOKUP_SQL),
    (jobs.customer_embedding_lookup, C.CUSTOMER_EMBEDDING_LOOKUP_SQL),
    (jobs.product_text, C.PRODUCT_TEXT_SQL),
    (jobs.purchase_history, C.PURCHASE_HISTORY_SQL),
    (jobs.purchased_products, C.PURCHASED_PRODUCTS_SQL),
    (jobs.purchase_embeddings, C.PURCHASE_EMBEDDINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, folder):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
