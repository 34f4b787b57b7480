"""Catalog and account lookups, purchase history pages and stored-vector lookups.

Id sets are DataFrames, so a lookup for a million ids is a semi join rather
than a literal list in the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.ranking import top_k
from cartwise.operators.purchases import distinct_purchases

PRODUCT_COLUMNS = ("product_id", "name", "category", "price", "description", "image_url",
                   "stock_quantity", "created_at", "updated_at")


def list_products(products: DataFrame, category: str | None = None, limit: int = 50,
                  offset: int = 0) -> DataFrame:
    """One page of the catalog in id order, optionally for one exact category string.

    ``total`` is the number of rows on the page, as the catalog page reports it.
    """
    rows = products if category is None else products.where(F.col("category") == F.lit(category))
    head = rows.orderBy("product_id").limit(int(offset) + int(limit))
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy("product_id")).cast("int"))
    page = numbered.where(F.col("position") > F.lit(int(offset)))
    return page.select("position", *PRODUCT_COLUMNS,
                       F.count(F.lit(1)).over(Window.partitionBy()).cast("long").alias("total"))


def requested_ids(table: DataFrame, column: str) -> DataFrame:
    """Distinct non-null ids of a column, as a key set for lookups."""
    return table.where(F.col(column).isNotNull()).select(column).distinct()


def products_by_id(products: DataFrame, ids: DataFrame) -> DataFrame:
    """Catalog rows of the requested product ids; unknown ids are absent."""
    return products.join(ids.select("product_id"), "product_id", "left_semi")


def customers_by_id(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """Account rows of the requested customer ids, exactly as stored."""
    return customers.join(ids.select("customer_id"), "customer_id", "left_semi")


def product_embedding_lookup(product_embeddings: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored product vectors of the requested ids; ids without a vector are absent."""
    return (product_embeddings.join(ids.select("product_id"), "product_id", "left_semi")
            .select("product_id", "embedding", "model_version_id", "created_at"))


def customer_embedding_lookup(customer_embeddings: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored customer vectors of the requested ids; nothing is computed for the rest."""
    return (customer_embeddings.join(ids.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "embedding", "model_version_id", "updated_at"))


def product_text(products: DataFrame) -> DataFrame:
    """Name, category and description joined by single spaces, NULL as empty."""
    return products.select("product_id", F.concat_ws(
        " ", *[F.coalesce(F.col(c), F.lit("")) for c in ("name", "category", "description")]
    ).alias("content"))


def purchase_history(purchases: DataFrame, products: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """Each customer's purchases newest first (undated first), one page per customer.

    Rows naming a deleted product are dropped before ranking; the page is cut
    with a per-customer limit Spark applies before the shuffle, and only the
    page rows are joined to the catalog for names and prices.
    """
    known = distinct_purchases(purchases).join(products.select("product_id"), "product_id", "left_semi")
    ranked = top_k(known, ["customer_id"],
                   [F.col("purchase_date").desc_nulls_first(), F.col("purchase_id")],
                   int(offset) + int(limit))
    page = ranked.where(F.col("rank") > F.lit(int(offset)))
    catalog = products.select("product_id", F.col("name").alias("product_name"), "category",
                              F.col("price").alias("unit_price"))
    return page.join(catalog, "product_id").select(
        "customer_id", "rank", "purchase_id", "product_id", "quantity", "purchase_date", "total_amount",
        "product_name", "category", "unit_price")


def purchased_products(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct bought products per customer with their current catalog columns."""
    pairs = purchases.select("customer_id", "product_id").distinct()
    return pairs.join(products.select("product_id", "name", "category", "price", "description"),
                      "product_id").select("customer_id", "product_id", "name", "category", "price",
                                           "description")


def purchase_embeddings(purchases: DataFrame, product_embeddings: DataFrame) -> DataFrame:
    """Each purchase row with the stored vector of its product; repeat purchases stay."""
    return (distinct_purchases(purchases).select("purchase_id", "customer_id", "product_id")
            .join(product_embeddings.select("product_id", "embedding"), "product_id")
            .select("purchase_id", "customer_id", "product_id", "embedding"))


LIST_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS position, *,
       count(*) OVER () AS total
FROM (SELECT * FROM products WHERE category = 'Electronics' ORDER BY product_id LIMIT 50 OFFSET 0)
"""

PRODUCTS_BY_ID_SQL = """
SELECT * FROM products WHERE product_id IN (SELECT product_id FROM purchase_feed WHERE product_id IS NOT NULL)
"""

CUSTOMERS_BY_ID_SQL = """
SELECT * FROM customers
WHERE customer_id IN (SELECT customer_id FROM purchase_feed WHERE customer_id IS NOT NULL)
"""

PRODUCT_EMBEDDING_LOOKUP_SQL = """
SELECT product_id, embedding, model_version_id, created_at FROM product_embeddings
WHERE product_id IN (SELECT product_id FROM purchase_feed WHERE product_id IS NOT NULL)
"""

CUSTOMER_EMBEDDING_LOOKUP_SQL = """
SELECT customer_id, embedding, model_version_id, updated_at FROM customer_embeddings
WHERE customer_id IN (SELECT customer_id FROM purchase_feed WHERE customer_id IS NOT NULL)
"""

PRODUCT_TEXT_SQL = """
SELECT product_id, concat_ws(' ', coalesce(name, ''), coalesce(category, ''), coalesce(description, ''))
  AS content FROM products
"""

PURCHASE_HISTORY_SQL = """
WITH r AS (SELECT d.*, CAST(row_number() OVER (PARTITION BY d.customer_id
                 ORDER BY d.purchase_date DESC NULLS FIRST, d.purchase_id) AS INTEGER) AS rank,
                 p.name AS product_name, p.category, p.price AS unit_price
           FROM (SELECT DISTINCT * FROM purchases) d JOIN products p USING (product_id))
SELECT customer_id, rank, purchase_id, product_id, quantity, purchase_date, total_amount,
       product_name, category, unit_price
FROM r WHERE rank > 0 AND rank <= 20
"""

PURCHASED_PRODUCTS_SQL = """
SELECT DISTINCT u.customer_id, u.product_id, p.name, p.category, p.price, p.description
FROM purchases u JOIN products p USING (product_id)
"""

PURCHASE_EMBEDDINGS_SQL = """
SELECT d.purchase_id, d.customer_id, d.product_id, e.embedding
FROM (SELECT DISTINCT purchase_id, customer_id, product_id FROM purchases) d
JOIN product_embeddings e USING (product_id)
"""
