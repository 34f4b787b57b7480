"""Exact nearest-neighbour searches over the stored customer and product vectors.

All searches end in the blocked kernel of :mod:`cartwise.functions.vectors`,
which never materialises a row per pair; searches within one table first rule
out the vectors that are too far away.  Distances are Euclidean in double
precision; zero vectors take part like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.list_sums import summed_lists
from cartwise.functions.vectors import TIE_DIGITS, nearest, similarity_from_distance
from cartwise.operators.pruned_search import own_neighbors
from cartwise.operators.purchases import purchase_lists
from cartwise.session import checkpointed


def customer_knn(customer_embeddings: DataFrame, k: int = 20) -> DataFrame:
    """For each customer with a vector, the ``k`` other customers nearest to it."""
    return own_neighbors(customer_embeddings.select("customer_id", F.col("embedding").alias("vec")), "customer_id", k)


def similar_customers(customer_embeddings: DataFrame, top_n: int = 5) -> DataFrame:
    """Nearest customers with a display score ``max(0, 1 - d/2)``."""
    return customer_knn(customer_embeddings, top_n).select(
        "query_id", "rank", "customer_id",
        similarity_from_distance(F.col("distance")).alias("similarity_score"), "distance")


def product_knn(customer_embeddings: DataFrame, product_embeddings: DataFrame, purchases: DataFrame,
                top_n: int = 10) -> DataFrame:
    """For each customer vector, the nearest products the customer never bought.

    Bought products are removed inside the search, before the limit.
    """
    queries = customer_embeddings.select(F.col("customer_id").alias("query_id"), F.col("embedding").alias("vec"))
    corpus = product_embeddings.select("product_id", F.col("embedding").alias("vec"))
    bought = purchases.select(F.col("customer_id").alias("query_id"), "product_id").distinct()
    found = nearest(queries, corpus, top_n, ["query_id"], "product_id", skip=bought, skip_cols=["query_id"])
    return found.select("query_id", "rank", "product_id", "distance")


def product_neighbors(product_embeddings: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other products of every product vector: (query_id, rank, product_id, distance)."""
    return own_neighbors(product_embeddings.select("product_id", F.col("embedding").alias("vec")), "product_id", k)


def similar_products(product_embeddings: DataFrame, products: DataFrame, top_n: int = 5,
                     min_score: float = 0.1) -> DataFrame:
    """Most similar other products with catalog columns.

    Scores under ``min_score`` and products missing from the catalog are
    removed after the limit, so ranks may have gaps.
    """
    scored = product_neighbors(product_embeddings, top_n).withColumn(
        "similarity_score", similarity_from_distance(F.col("distance")))
    catalog = products.select("product_id", "name", "category", F.col("price").cast("double").alias("price"))
    return (scored.where(F.col("similarity_score") >= F.lit(min_score))
            .join(catalog, "product_id")
            .select("query_id", "rank", "product_id", "similarity_score",
                    F.lit("similar_product").alias("reason"), "name", "category", "price"))


def neighbor_product_quantities(customer_embeddings: DataFrame, purchases: DataFrame, k: int = 20) -> DataFrame:
    """Per customer, units bought of each product by their ``k`` nearest neighbours."""
    lists = checkpointed(purchase_lists(purchases))
    near = customer_knn(customer_embeddings, k).groupBy(F.col("query_id").alias("customer_id")).agg(
        F.collect_list("customer_id").alias("sources"))
    queries = checkpointed(near.select("customer_id", F.lit(0).alias("part"), F.lit(1).alias("parts"), "sources",
                          F.transform("sources", lambda _: F.lit(1.0)).alias("weights"), F.array().cast("array<bigint>").alias("own")))
    found = summed_lists(queries, lists.withColumnRenamed("customer_id", "source").withColumn("whole", F.lit(True)))
    return found.select("customer_id", "product_id", F.col("score").cast("long").alias("quantity"))


# ------------------------------------------------- the same results as DuckDB SQL

def knn_sql(query_table: str, query_key: str, item_table: str, item_key: str, k: int,
            self_join: bool, skip_bought: bool = False) -> str:
    """Brute-force k-nearest search in DuckDB: every pair, ranked."""
    cond = f"a.{query_key} <> b.{item_key}" if self_join else "TRUE"
    skip = (f" AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = a.{query_key}"
            f" AND p.product_id = b.{item_key})") if skip_bought else ""
    return f"""
WITH a AS (SELECT {query_key}, CAST(embedding AS DOUBLE[]) AS v FROM {query_table}),
b AS (SELECT {item_key}, CAST(embedding AS DOUBLE[]) AS v FROM {item_table}),
d AS (SELECT a.{query_key} AS query_id, b.{item_key} AS item, list_distance(a.v, b.v) AS distance
      FROM a JOIN b ON len(a.v) = len(b.v) AND {cond}{skip}),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(distance, {TIE_DIGITS}), item) AS rank
      FROM d)
SELECT query_id, CAST(rank AS INTEGER) AS rank, item AS {item_key}, distance FROM r WHERE rank <= {k}
"""


CUSTOMER_KNN_SQL = knn_sql("customer_embeddings", "customer_id", "customer_embeddings", "customer_id", 20, True)

SIMILAR_CUSTOMERS_SQL = f"""
SELECT query_id, rank, customer_id, greatest(0.0, 1.0 - distance / 2) AS similarity_score, distance
FROM ({knn_sql("customer_embeddings", "customer_id", "customer_embeddings", "customer_id", 5, True)})
"""

PRODUCT_KNN_SQL = knn_sql("customer_embeddings", "customer_id", "product_embeddings", "product_id", 10,
                          False, skip_bought=True)

SIMILAR_PRODUCTS_SQL = f"""
WITH n AS ({knn_sql("product_embeddings", "product_id", "product_embeddings", "product_id", 5, True)})
SELECT n.query_id, n.rank, n.product_id, greatest(0.0, 1.0 - n.distance / 2) AS similarity_score,
       'similar_product' AS reason, p.name, p.category, CAST(p.price AS DOUBLE) AS price
FROM n JOIN products p USING (product_id)
WHERE greatest(0.0, 1.0 - n.distance / 2) >= 0.1
"""

NEIGHBOR_PRODUCT_QUANTITIES_SQL = f"""
WITH n AS ({CUSTOMER_KNN_SQL}),
i AS (SELECT customer_id, product_id, sum(quantity) AS q FROM (SELECT DISTINCT * FROM purchases)
      GROUP BY customer_id, product_id)
SELECT n.query_id AS customer_id, i.product_id, CAST(sum(i.q) AS BIGINT) AS quantity
FROM n JOIN i ON i.customer_id = n.customer_id GROUP BY n.query_id, i.product_id
"""
