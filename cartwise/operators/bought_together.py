"""Products bought by the same customers.

Common buyers are counted over pairs of products per customer.  A few accounts buy in bulk, and
one that bought most of the catalog would alone make a pair of almost any two products.  The
largest accounts are therefore not paired: each product carries one bit for each of them, and
the bits that two products share add to their count.  Pairs that only such accounts
have in common are ranked once per bit pattern, as all products with that pattern rank them alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.ranking import top_k
from cartwise.functions.vectors import TIE_DIGITS
from cartwise.operators.purchases import purchased_product_ids
from cartwise.session import checkpointed

# At most so many accounts are kept as bits, those with more distinct products than BULK_PRODUCTS.
BULK_ACCOUNTS = 8
BULK_PRODUCTS = 500


def common_buyers(bought: DataFrame) -> DataFrame:
    """Customers who bought both products, for all pairs (low_id < high_id) that someone did."""
    low = bought.select("customer_id", F.col("product_id").alias("low_id"))
    high = bought.select("customer_id", F.col("product_id").alias("high_id"))
    return low.join(high, "customer_id").where("low_id < high_id").groupBy("low_id", "high_id").agg(F.count("*").alias("together"))


def bought_together(products: DataFrame, purchases: DataFrame, top_n: int = 5, min_common: int = 2,
                    bulk_products: int = BULK_PRODUCTS) -> DataFrame:
    """For each catalog product, the ``top_n`` others most often bought by the same customers.

    ``similarity`` is the number of common buyers over the root of the product of both numbers of buyers; pairs
    with fewer than ``min_common`` are left out.  Similarities equal to 9 decimals tie and go to the smaller id.
    """
    catalog = products.select("product_id", "name", "category", "price")
    bought = checkpointed(purchased_product_ids(purchases).join(catalog.select("product_id"), "product_id", "left_semi"))
    sizes = bought.groupBy("customer_id").count().where(F.col("count") > bulk_products)
    bulk = [row.customer_id for row in sizes.orderBy(F.desc("count"), "customer_id").limit(BULK_ACCOUNTS).collect()]
    bit = sum((F.when(F.col("customer_id") == owner, 1 << k).otherwise(0) for k, owner in enumerate(bulk)), F.lit(0))
    sold = checkpointed(bought.groupBy("product_id").agg(F.count("*").alias("buyers"), F.sum(bit).cast("int").alias("bits")))

    def side(name: str) -> DataFrame:
        return sold.select(F.col("product_id").alias(f"{name}_id"), F.col("buyers").alias(f"{name}_buyers"), F.col("bits").alias(f"{name}_bits"))

    pairs = common_buyers(bought.where(~F.col("customer_id").isin(bulk)))
    pairs = checkpointed(pairs.join(side("low"), "low_id").join(side("high"), "high_id").select(
        "low_id", "high_id", "low_buyers", "high_buyers",
        (F.col("together") + F.bit_count(F.col("low_bits").bitwiseAND(F.col("high_bits")))).alias("common_buyers"))
        .where(F.col("common_buyers") >= min_common))
    similarity = F.col("common_buyers") / F.sqrt(F.col("query_buyers").cast("double") * F.col("buyers"))
    order = [F.round("similarity", TIE_DIGITS).desc(), F.col("product_id")]
    columns = ["query_id", "query_buyers", "product_id", "buyers", "common_buyers"]
    both = pairs.select("low_id", "low_buyers", "high_id", "high_buyers", "common_buyers").toDF(*columns).unionByName(
        pairs.select("high_id", "high_buyers", "low_id", "low_buyers", "common_buyers").toDF(*columns))
    best = top_k(both.withColumn("similarity", similarity), ["query_id"], order, top_n).drop("rank")
    if bulk:
        best = best.unionByName(_through_bulk_accounts(sold, len(bulk), top_n, min_common).withColumn("similarity", similarity))
        # A pair found both ways has its whole count in the first.
        best = best.groupBy("query_id", "product_id").agg(F.max("common_buyers").alias("common_buyers"), F.max("similarity").alias("similarity"))
        best = top_k(best, ["query_id"], order, top_n)
    else:
        best = top_k(best, ["query_id"], order, top_n)
    return best.join(catalog, "product_id").select(
        "query_id", "rank", "product_id", "common_buyers", "similarity", "name", "category", "price")


def _through_bulk_accounts(sold: DataFrame, accounts: int, top_n: int, min_common: int) -> DataFrame:
    """For each product, the best others by the bulk accounts in common alone.

    For a product with given bits, common accounts over the root of the other's buyers decides, so the list is
    the same for all products with these bits; one more than ``top_n`` makes up for the product itself.
    """
    few = top_k(sold.where("bits > 0"), ["bits"], [F.col("buyers"), F.col("product_id")], top_n + 1).drop("rank")
    shared = F.bit_count(F.col("bits").bitwiseAND(F.col("query_bits")))
    # At most 2 ** BULK_ACCOUNTS patterns, each with top_n + 1 products.
    lists = few.withColumn("query_bits", F.explode(F.sequence(F.lit(1), F.lit((1 << accounts) - 1)))).withColumn(
        "common_buyers", shared.cast("long")).where(F.col("common_buyers") >= min_common)
    lists = top_k(lists, ["query_bits"], [(F.col("common_buyers") / F.sqrt("buyers")).desc(), F.col("product_id")], top_n + 1)
    queries = sold.select(F.col("product_id").alias("query_id"), F.col("buyers").alias("query_buyers"), F.col("bits").alias("query_bits"))
    return queries.join(lists, "query_bits").where("query_id <> product_id").select(
        "query_id", "query_buyers", "product_id", "buyers", "common_buyers")


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_id FROM purchases WHERE product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
c AS (SELECT x.product_id AS query_id, y.product_id, count(*) AS common_buyers
      FROM b x JOIN b y USING (customer_id) WHERE x.product_id <> y.product_id GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT c.*, common_buyers / sqrt(q.buyers::DOUBLE * p.buyers) AS similarity
      FROM c JOIN n q ON q.product_id = query_id JOIN n p ON p.product_id = c.product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 9) DESC, product_id) AS rank FROM s)
SELECT query_id, CAST(rank AS INTEGER) AS rank, product_id, common_buyers, similarity, name, category, price
FROM r JOIN products USING (product_id) WHERE rank <= 5
"""
