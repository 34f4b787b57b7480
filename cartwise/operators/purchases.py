"""Purchase-derived tables: de-duplicated purchases and customer-product interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.ranking import with_position


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """One row per ``purchase_id``; rows sharing an id are exact copies."""
    return purchases.dropDuplicates(["purchase_id"])


def interactions(purchases: DataFrame) -> DataFrame:
    """Summed quantity per (customer, product): the matrix every recommender starts from."""
    return (distinct_purchases(purchases)
            .groupBy("customer_id", "product_id")
            .agg(F.sum(F.col("quantity").cast("long")).alias("quantity")))


def purchase_lists(purchases: DataFrame) -> DataFrame:
    """Each buyer's products in ascending order with their summed quantities: (customer_id, items, amounts).

    Copies of a purchase name the same customer, so dealing the rows out by customer once serves every step.
    """
    rows = (purchases.select("customer_id", "purchase_id", "product_id", "quantity").repartition("customer_id")
            .dropDuplicates(["customer_id", "purchase_id"]))
    sums = rows.groupBy("customer_id", "product_id").agg(F.sum(F.col("quantity").cast("double")).alias("quantity"))
    lists = sums.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("product_id", "quantity"))).alias("bought"))
    return lists.select("customer_id", F.col("bought.product_id").alias("items"), F.col("bought.quantity").alias("amounts"))


def purchase_count_vector(purchases: DataFrame) -> DataFrame:
    """Number of purchase rows per (customer, product), whatever the quantities."""
    return (distinct_purchases(purchases)
            .groupBy("customer_id", "product_id")
            .agg(F.count(F.lit(1)).alias("purchase_count")))


def purchased_product_ids(purchases: DataFrame) -> DataFrame:
    """Distinct (customer, product) pairs that were ever bought."""
    return purchases.select("customer_id", "product_id").distinct()


def customers_with_purchases(purchases: DataFrame) -> DataFrame:
    """Distinct buyers with their 1-based place in id order."""
    buyers = purchases.select("customer_id").distinct()
    return with_position(buyers, ["customer_id"]).select("position", "customer_id")


def user_item_matrix(purchases: DataFrame) -> DataFrame:
    """The buyer x sold-product quantity matrix in long form with row and column positions.

    Positions are 0-based places in ascending id order.  An empty purchase
    table is an error: there is no matrix to train on.
    """
    inter = interactions(purchases)
    if inter.isEmpty():
        raise ValueError("no purchases: the interaction matrix would be empty")
    rows = with_position(inter.select("customer_id").distinct(), ["customer_id"], "row_index")
    cols = with_position(inter.select("product_id").distinct(), ["product_id"], "col_index")
    return (inter.join(rows, "customer_id").join(cols, "product_id")
            .select("customer_id", "product_id",
                    (F.col("row_index") - 1).alias("row_index"),
                    (F.col("col_index") - 1).alias("col_index"),
                    "quantity"))


INTERACTIONS_SQL = """
SELECT customer_id, product_id, CAST(sum(quantity) AS BIGINT) AS quantity
FROM (SELECT DISTINCT * FROM purchases) GROUP BY customer_id, product_id
"""

PURCHASE_COUNT_VECTOR_SQL = """
SELECT customer_id, product_id, count(*) AS purchase_count
FROM (SELECT DISTINCT * FROM purchases) GROUP BY customer_id, product_id
"""

PURCHASED_PRODUCT_IDS_SQL = "SELECT DISTINCT customer_id, product_id FROM purchases"

CUSTOMERS_WITH_PURCHASES_SQL = """
SELECT row_number() OVER (ORDER BY customer_id) AS position, customer_id
FROM (SELECT DISTINCT customer_id FROM purchases)
"""

USER_ITEM_MATRIX_SQL = """
WITH i AS (SELECT customer_id, product_id, CAST(sum(quantity) AS BIGINT) AS quantity
           FROM (SELECT DISTINCT * FROM purchases) GROUP BY customer_id, product_id),
r AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS row_index
      FROM (SELECT DISTINCT customer_id FROM i)),
c AS (SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS col_index
      FROM (SELECT DISTINCT product_id FROM i))
SELECT i.customer_id, i.product_id, r.row_index, c.col_index, i.quantity
FROM i JOIN r USING (customer_id) JOIN c USING (product_id)
"""
