"""Sales and customer reports: popularity, product and category sales, customer
features, segments and data-set summaries.

Purchases are counted once per ``purchase_id`` everywhere.  Aggregations run
partial-then-final, so the best-selling product and the bulk-buying account
never gather their rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwise.functions.frames import side_by_side
from cartwise.functions.money import MONEY, mean_money, monthly_rate
from cartwise.functions.ranking import global_top_k
from cartwise.functions.times import DEFAULT_AS_OF, minus_days, ntz
from cartwise.operators.purchases import distinct_purchases

SEGMENTS = ("Heavy (15+)", "Regular (5-14)", "Light (2-4)", "One-time (1)")
NO_PURCHASE_SEGMENT = "None (0)"


# ---------------------------------------------------------------- popularity

def product_purchase_counts(purchases: DataFrame) -> DataFrame:
    """Purchase rows per product id (quantity ignored), for every sold product."""
    return (distinct_purchases(purchases).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("purchase_count")))


def popular_products(purchases: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` most bought products by purchase rows; ties to the smaller id."""
    counts = product_purchase_counts(purchases)
    top = global_top_k(counts, [F.desc("purchase_count"), F.asc("product_id")], limit)
    return top.select("rank", "product_id", "purchase_count")


def popular_products_revenue(products: DataFrame, purchases: DataFrame, limit_count: int = 10) -> DataFrame:
    """Top catalog products by purchase rows with name, category and revenue.

    Every catalog product takes part, so unsold ones (count 0, revenue NULL)
    can fill the list.
    """
    sales = (distinct_purchases(purchases).groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("purchase_count"),
                  F.sum("total_amount").cast(MONEY).alias("total_revenue")))
    rows = (products.select("product_id", F.col("name").alias("product_name"), "category")
            .join(sales, "product_id", "left")
            .withColumn("purchase_count", F.coalesce("purchase_count", F.lit(0)).cast("long")))
    top = global_top_k(rows, [F.desc("purchase_count"), F.asc("product_id")], limit_count)
    return top.select("rank", "product_id", "product_name", "category", "purchase_count", "total_revenue")


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again later, and what they spend.

    One row per ``cohort_month`` and number of calendar months since it in which one of its customers
    bought.  Undated purchases are left out.  Rows are first summed per customer and month, so
    the windows see months, not purchases.
    """
    monthly = (distinct_purchases(purchases).where("purchase_date is not null")
               .groupBy("customer_id", F.trunc("purchase_date", "month").alias("month"))
               .agg(F.sum("total_amount").alias("spent")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (monthly.withColumn("cohort_month", first).groupBy("cohort_month", since.cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("spent").cast(MONEY).alias("revenue")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", size).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "revenue")


COHORT_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases WHERE purchase_date IS NOT NULL),
f AS (SELECT customer_id, CAST(date_trunc('month', min(purchase_date)) AS DATE) AS cohort_month FROM p GROUP BY customer_id),
n AS (SELECT cohort_month, count(*) AS cohort_customers FROM f GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, purchase_date) AS INTEGER) AS months_since, cohort_customers,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_customers AS retention,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM p JOIN f USING (customer_id) JOIN n USING (cohort_month) GROUP BY cohort_month, months_since, cohort_customers
"""


def product_analytics(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per catalog product: purchase rows, units, revenue and mean line value."""
    sales = (distinct_purchases(purchases).groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("times_purchased"),
                  F.sum(F.col("quantity").cast("long")).alias("total_quantity_sold"),
                  F.sum("total_amount").cast(MONEY).alias("total_revenue"),
                  F.avg(F.col("total_amount").cast("double")).alias("avg_transaction_value")))
    return (products.select("product_id", "name", "category", "price")
            .join(sales, "product_id", "left")
            .select("product_id", "name", "category", "price",
                    F.coalesce("times_purchased", F.lit(0)).cast("long").alias("times_purchased"),
                    "total_quantity_sold", "total_revenue", "avg_transaction_value"))


def category_sales_report(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Sales rolled up per category string as stored (case and blanks matter).

    Purchases are first reduced to one row per (product, customer), so the
    join with the catalog carries pairs rather than purchase lines; distinct
    buyers are then counted per category.
    """
    per_pair = (distinct_purchases(purchases)
                .groupBy("product_id", "customer_id")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.sum(F.col("quantity").cast("long")).alias("units"),
                     F.sum("total_amount").alias("revenue")))
    catalog = products.select("product_id", "category")
    sold = per_pair.join(catalog, "product_id")
    per_category = (sold.groupBy("category")
                    .agg(F.count_distinct("product_id").alias("sold_products"),
                         F.sum("rows").alias("purchase_rows"),
                         F.sum("units").alias("units"),
                         F.sum("revenue").cast(MONEY).alias("revenue"),
                         F.count_distinct("customer_id").alias("buyers")))
    sizes = catalog.groupBy("category").agg(F.count(F.lit(1)).alias("product_count"))
    return (sizes.join(per_category, "category", "left")
            .select("category", "product_count",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("sold_products", "purchase_rows", "units")],
                    F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
                    F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers")))


def products_per_category(products: DataFrame) -> DataFrame:
    """Number of catalog products per category string, largest first."""
    return (products.groupBy("category").agg(F.count(F.lit(1)).alias("product_count"))
            .orderBy(F.desc("product_count"), "category"))


def product_categories(products: DataFrame) -> DataFrame:
    """Distinct category strings with their place in code-point order.

    The number of categories is bounded by the catalog's taxonomy, so one
    ordered window over them is cheap.
    """
    cats = products.select("category").distinct()
    return cats.select(F.row_number().over(Window.orderBy("category")).cast("int").alias("position"),
                       "category")


def top_product_names(products: DataFrame, purchases: DataFrame, limit: int = 5) -> DataFrame:
    """The most bought product names; namesakes with different ids merge."""
    counts = product_purchase_counts(purchases)
    per_name = (counts.join(products.select("product_id", "name"), "product_id")
                .groupBy("name").agg(F.sum("purchase_count").alias("purchase_count")))
    top = global_top_k(per_name, [F.desc("purchase_count"), F.asc("name")], limit)
    return top.select("name", F.col("purchase_count").cast("long").alias("purchase_count"))


# ----------------------------------------------------------- customer features

def pair_stats(purchases: DataFrame) -> DataFrame:
    """Per (customer, product): purchase rows, spend and first and last dated purchase.

    The customer-level reports all start from this one aggregate, so the
    purchase table is de-duplicated and shuffled once per plan.
    """
    return (distinct_purchases(purchases).groupBy("customer_id", "product_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("spent"),
                 F.min("purchase_date").alias("first_date"), F.max("purchase_date").alias("last_date")))


def _favorite_from_pairs(products: DataFrame, pairs: DataFrame) -> DataFrame:
    per_category = (pairs.select("customer_id", "product_id", "n")
                    .join(products.select("product_id", "category"), "product_id")
                    .groupBy("customer_id", "category").agg(F.sum("n").alias("n")))
    best = per_category.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("category").alias("category"))).alias("best"))
    return best.select("customer_id", F.col("best.category").alias("favorite_category"),
                       (-F.col("best.neg_n")).cast("long").alias("purchase_count"))


def favorite_category(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per buyer, the category with the most purchase rows; ties to the smallest string."""
    return _favorite_from_pairs(products, pair_stats(purchases))


def purchase_frequency(purchases: DataFrame) -> DataFrame:
    """Purchases per 30-day month over each buyer's dated span (at least one month)."""
    stats = (distinct_purchases(purchases).groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("purchase_count"),
                  F.min("purchase_date").alias("first_purchase_date"),
                  F.max("purchase_date").alias("last_purchase_date")))
    return stats.select("customer_id", "purchase_count", "first_purchase_date", "last_purchase_date",
                        monthly_rate(F.col("purchase_count"), F.col("first_purchase_date"),
                                     F.col("last_purchase_date")).alias("purchase_frequency"))


def _customer_stats(purchases: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    pairs = pair_stats(purchases) if pairs is None else pairs
    return (pairs.groupBy("customer_id")
            .agg(F.sum("n").alias("n"), F.sum("spent").alias("spent"),
                 F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))


def customer_features(customers: DataFrame, products: DataFrame, purchases: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The feature row of every customer, rebuilt from the whole purchase history."""
    pairs = pair_stats(purchases)
    stats = _customer_stats(purchases, pairs)
    fav = _favorite_from_pairs(products, pairs).select("customer_id", "favorite_category")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return (customers.select("customer_id")
            .join(stats, "customer_id", "left")
            .join(fav, "customer_id", "left")
            .select("customer_id",
                    n.alias("total_purchases"),
                    F.coalesce(F.col("spent"), F.lit(0)).cast(MONEY).alias("total_spent"),
                    mean_money(F.col("spent"), n).alias("avg_order_value"),
                    "favorite_category",
                    F.col("last_date").alias("last_purchase_date"),
                    monthly_rate(n, F.col("first_date"), F.col("last_date")).alias("purchase_frequency"),
                    ntz(as_of).alias("updated_at")))


def customer_status(last_purchase: Column, as_of: dt.datetime) -> Column:
    """'Active' within 30 days of ``as_of``, 'At Risk' within 90, else 'Inactive'."""
    return (F.when(last_purchase > ntz(minus_days(as_of, 30)), F.lit("Active"))
            .when(last_purchase > ntz(minus_days(as_of, 90)), F.lit("At Risk"))
            .otherwise(F.lit("Inactive")))


FEATURE_COLUMNS = ("total_purchases", "total_spent", "avg_order_value", "favorite_category",
                   "last_purchase_date", "purchase_frequency")


def analytics_from_features(customers: DataFrame, features: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Join features to accounts and derive the activity status at ``as_of``."""
    return (customers.select("customer_id", "name", "email")
            .join(features.select("customer_id", *FEATURE_COLUMNS), "customer_id", "left")
            .select("customer_id", "name", "email", *FEATURE_COLUMNS,
                    customer_status(F.col("last_purchase_date"), as_of).alias("customer_status")))


def customer_analytics(customers: DataFrame, products: DataFrame, purchases: DataFrame,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every customer with name, email, features and activity status."""
    features = customer_features(customers, products, purchases, as_of)
    return analytics_from_features(customers, features, as_of)


def segment_of(n: Column) -> Column:
    """Segment label for a customer with ``n`` purchase rows."""
    return (F.when(n >= 15, F.lit(SEGMENTS[0]))
            .when(n >= 5, F.lit(SEGMENTS[1]))
            .when(n >= 2, F.lit(SEGMENTS[2]))
            .when(n >= 1, F.lit(SEGMENTS[3]))
            .otherwise(F.lit(NO_PURCHASE_SEGMENT)))


def customer_segments(purchases: DataFrame) -> DataFrame:
    """Buyers counted per purchase-row segment, heaviest segment first."""
    per_customer = (distinct_purchases(purchases).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_customer.groupBy(segment_of(F.col("n")).alias("segment"))
            .agg(F.count(F.lit(1)).alias("customer_count"), F.min("n").alias("_min"))
            .orderBy(F.desc("_min")).drop("_min"))


def status_by_segment(customers: DataFrame, products: DataFrame, purchases: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers cross-counted by activity status and purchase segment, with their spend."""
    stats = _customer_stats(purchases)
    rows = (customers.select("customer_id").join(stats, "customer_id", "left")
            .select(customer_status(F.col("last_date"), as_of).alias("customer_status"),
                    segment_of(F.coalesce(F.col("n"), F.lit(0))).alias("segment"),
                    F.coalesce(F.col("spent"), F.lit(0)).alias("spent")))
    return (rows.groupBy("customer_status", "segment")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("spent").cast(MONEY).alias("total_spent")))


# ------------------------------------------------------------ data summaries

def _matrix_counts(purchases: DataFrame) -> DataFrame:
    pairs = purchases.select("customer_id", "product_id").distinct()
    return pairs.agg(F.count_distinct("customer_id").alias("buyers"),
                     F.count_distinct("product_id").alias("sold_products"),
                     F.count(F.lit(1)).alias("pairs"))


def matrix_stats(purchases: DataFrame) -> DataFrame:
    """Buyers, sold products, distinct pairs and sparsity of the interaction matrix."""
    cells = F.col("buyers") * F.col("sold_products")
    return _matrix_counts(purchases).select(
        "buyers", "sold_products", "pairs",
        F.when(cells > 0, 1.0 - F.col("pairs") / cells.cast("double")).otherwise(F.lit(0.0))
        .alias("sparsity"))


def embedding_counts(product_embeddings: DataFrame, customer_embeddings: DataFrame,
                     model_versions: DataFrame) -> DataFrame:
    """Row counts of the stored vector tables and the model registry."""
    return side_by_side(product_embeddings.agg(F.count(F.lit(1)).alias("product_embeddings")),
                    customer_embeddings.agg(F.count(F.lit(1)).alias("customer_embeddings")),
                    model_versions.agg(F.count(F.lit(1)).alias("model_versions")))


def dataset_metrics(products: DataFrame, customers: DataFrame, purchases: DataFrame,
                    model_versions: DataFrame) -> DataFrame:
    """Table sizes, purchases per customer, matrix sparsity and the last training time."""
    cells = (F.col("buyers") * F.col("sold_products")).cast("decimal(38,0)")
    sparsity = F.when(cells > 0, F.round(
        F.lit(1).cast("decimal(38,18)") - F.col("pairs").cast("decimal(38,18)") / cells, 4)
    ).otherwise(F.lit(0)).cast("decimal(10,4)")
    n_cust = F.col("total_customers")
    avg = F.when(n_cust > 0, F.round(F.col("total_purchases").cast("decimal(38,18)")
                                     / F.when(n_cust > 0, n_cust).otherwise(1).cast("decimal(20,0)"), 2)
                 ).otherwise(F.lit(0)).cast(MONEY)
    return (side_by_side(products.agg(F.count(F.lit(1)).alias("total_products")),
                     customers.agg(F.count(F.lit(1)).alias("total_customers")),
                     distinct_purchases(purchases).agg(F.count(F.lit(1)).alias("total_purchases")),
                     _matrix_counts(purchases),
                     model_versions.agg(F.max("created_at").alias("last_training")))
            .select("total_products", "total_customers", "total_purchases",
                    avg.alias("avg_purchases_per_customer"), sparsity.alias("matrix_sparsity"),
                    "last_training"))


def cold_start_report(customers: DataFrame, products: DataFrame, purchases: DataFrame,
                      customer_embeddings: DataFrame, product_embeddings: DataFrame) -> DataFrame:
    """Customers and products the recommenders cannot personalise for."""
    buyers = purchases.select("customer_id").distinct()
    sold = purchases.select("product_id").distinct()
    cust_vec = customer_embeddings.select("customer_id").distinct()
    prod_vec = product_embeddings.select("product_id").distinct()
    cust_ids = customers.select("customer_id")
    prod_ids = products.select("product_id")

    def count_anti(left: DataFrame, right: DataFrame, key: str, name: str) -> DataFrame:
        return left.join(right, key, "left_anti").agg(F.count(F.lit(1)).alias(name))

    return side_by_side(count_anti(cust_ids, buyers, "customer_id", "customers_without_purchases"),
                    count_anti(cust_ids, cust_vec, "customer_id", "customers_without_vector"),
                    count_anti(prod_ids, sold, "product_id", "products_unsold"),
                    count_anti(prod_ids, prod_vec, "product_id", "products_without_vector"),
                    count_anti(customer_embeddings.select("customer_id"), cust_ids, "customer_id",
                               "orphan_customer_vectors"),
                    count_anti(product_embeddings.select("product_id"), prod_ids, "product_id",
                               "orphan_product_vectors"))


# ------------------------------------------------- the same results as DuckDB SQL

_DP = "(SELECT DISTINCT * FROM purchases)"

POPULAR_PRODUCTS_SQL = f"""
WITH c AS (SELECT product_id, count(*) AS purchase_count FROM {_DP} GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY purchase_count DESC, product_id) AS INTEGER) AS rank,
       product_id, purchase_count
FROM c ORDER BY purchase_count DESC, product_id LIMIT 10
"""

POPULAR_PRODUCTS_REVENUE_SQL = f"""
WITH s AS (SELECT product_id, count(*) AS n, sum(total_amount) AS rev FROM {_DP} GROUP BY product_id),
r AS (SELECT p.product_id, p.name AS product_name, p.category, coalesce(s.n, 0) AS purchase_count,
             CAST(s.rev AS DECIMAL(18,2)) AS total_revenue
      FROM products p LEFT JOIN s USING (product_id))
SELECT CAST(row_number() OVER (ORDER BY purchase_count DESC, product_id) AS INTEGER) AS rank, *
FROM r ORDER BY purchase_count DESC, product_id LIMIT 10
"""

PRODUCT_ANALYTICS_SQL = f"""
WITH s AS (SELECT product_id, count(*) AS n, CAST(sum(quantity) AS BIGINT) AS q,
                  CAST(sum(total_amount) AS DECIMAL(18,2)) AS rev, avg(CAST(total_amount AS DOUBLE)) AS a
           FROM {_DP} GROUP BY product_id)
SELECT p.product_id, p.name, p.category, p.price, coalesce(s.n, 0) AS times_purchased,
       s.q AS total_quantity_sold, s.rev AS total_revenue, s.a AS avg_transaction_value
FROM products p LEFT JOIN s USING (product_id)
"""

CATEGORY_SALES_REPORT_SQL = f"""
WITH j AS (SELECT d.*, p.category FROM {_DP} d JOIN products p USING (product_id)),
s AS (SELECT category, count(DISTINCT product_id) AS sold_products, count(*) AS purchase_rows,
             CAST(sum(quantity) AS BIGINT) AS units, sum(total_amount) AS revenue,
             count(DISTINCT customer_id) AS buyers FROM j GROUP BY category),
c AS (SELECT category, count(*) AS product_count FROM products GROUP BY category)
SELECT c.category, c.product_count, coalesce(s.sold_products, 0) AS sold_products,
       coalesce(s.purchase_rows, 0) AS purchase_rows, coalesce(s.units, 0) AS units,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue, coalesce(s.buyers, 0) AS buyers
FROM c LEFT JOIN s USING (category)
"""

PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, count(*) AS product_count FROM products GROUP BY category
ORDER BY product_count DESC, category
"""

PRODUCT_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position, category
FROM (SELECT DISTINCT category FROM products)
"""

TOP_PRODUCT_NAMES_SQL = f"""
SELECT p.name, count(*) AS purchase_count FROM {_DP} d JOIN products p USING (product_id)
GROUP BY p.name ORDER BY purchase_count DESC, p.name LIMIT 5
"""

FAVORITE_CATEGORY_SQL = f"""
WITH c AS (SELECT d.customer_id, p.category, count(*) AS n
           FROM {_DP} d JOIN products p USING (product_id) GROUP BY d.customer_id, p.category)
SELECT customer_id, arg_min(category, (-n, category)) AS favorite_category, max(n) AS purchase_count
FROM c GROUP BY customer_id
"""

# Rates are rounded half up on exact integers: floor((2 * n * 2592000 + s) / (2 * s)) / 100,
# with s = max(span seconds, 2592000), written out as a rational.
_RATE = """CASE WHEN {last} IS NULL THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(
  ((200 * CAST({n} AS HUGEINT) * 2592000 + greatest(CAST(epoch({last}) - epoch({first}) AS HUGEINT), 2592000))
   // (2 * greatest(CAST(epoch({last}) - epoch({first}) AS HUGEINT), 2592000))) * 0.01 AS DECIMAL(18,2)) END"""

PURCHASE_FREQUENCY_SQL = f"""
SELECT customer_id, count(*) AS purchase_count, min(purchase_date) AS first_purchase_date,
       max(purchase_date) AS last_purchase_date,
       {_RATE.format(n='count(*)', first='min(purchase_date)', last='max(purchase_date)')} AS purchase_frequency
FROM {_DP} GROUP BY customer_id
"""

_MEAN = """CASE WHEN {n} = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(
  ((2 * CAST(round({total} * 100) AS HUGEINT) + {n}) // (2 * {n})) * 0.01 AS DECIMAL(18,2)) END"""

_FEATURES_CTE = f"""
s AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS spent, min(purchase_date) AS f,
             max(purchase_date) AS l FROM {_DP} GROUP BY customer_id),
fc AS (SELECT customer_id, arg_min(category, (-n, category)) AS favorite_category FROM (
         SELECT d.customer_id, p.category, count(*) AS n FROM {_DP} d JOIN products p USING (product_id)
         GROUP BY d.customer_id, p.category) GROUP BY customer_id),
feat AS (SELECT c.customer_id, coalesce(s.n, 0) AS total_purchases,
                CAST(coalesce(s.spent, 0) AS DECIMAL(18,2)) AS total_spent,
                {_MEAN.format(n='coalesce(s.n, 0)', total='coalesce(s.spent, 0)')} AS avg_order_value,
                fc.favorite_category, s.l AS last_purchase_date,
                {_RATE.format(n='coalesce(s.n, 0)', first='s.f', last='s.l')} AS purchase_frequency
         FROM customers c LEFT JOIN s USING (customer_id) LEFT JOIN fc USING (customer_id))
"""

CUSTOMER_FEATURES_SQL = f"""
WITH {_FEATURES_CTE}
SELECT *, TIMESTAMP '2025-10-01 00:00:00' AS updated_at FROM feat
"""

_STATUS = """CASE WHEN {last} > TIMESTAMP '{as_of}' - INTERVAL 30 DAY THEN 'Active'
  WHEN {last} > TIMESTAMP '{as_of}' - INTERVAL 90 DAY THEN 'At Risk' ELSE 'Inactive' END"""

CUSTOMER_ANALYTICS_SQL = f"""
WITH {_FEATURES_CTE}
SELECT c.customer_id, c.name, c.email, f.total_purchases, f.total_spent, f.avg_order_value,
       f.favorite_category, f.last_purchase_date, f.purchase_frequency,
       {_STATUS.format(last='f.last_purchase_date', as_of='2025-10-01 00:00:00')} AS customer_status
FROM customers c JOIN feat f USING (customer_id)
"""

_SEGMENT = """CASE WHEN {n} >= 15 THEN 'Heavy (15+)' WHEN {n} >= 5 THEN 'Regular (5-14)'
  WHEN {n} >= 2 THEN 'Light (2-4)' WHEN {n} >= 1 THEN 'One-time (1)' ELSE 'None (0)' END"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT {_SEGMENT.format(n='n')} AS segment, count(*) AS customer_count
FROM (SELECT customer_id, count(*) AS n FROM {_DP} GROUP BY customer_id)
GROUP BY 1 ORDER BY min(n) DESC
"""

STATUS_BY_SEGMENT_SQL = f"""
WITH s AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS spent, max(purchase_date) AS l
           FROM {_DP} GROUP BY customer_id),
r AS (SELECT {_STATUS.format(last='s.l', as_of='2025-10-01 00:00:00')} AS customer_status,
             {_SEGMENT.format(n='coalesce(s.n, 0)')} AS segment, coalesce(s.spent, 0) AS spent
      FROM customers c LEFT JOIN s USING (customer_id))
SELECT customer_status, segment, count(*) AS customer_count, CAST(sum(spent) AS DECIMAL(18,2)) AS total_spent
FROM r GROUP BY customer_status, segment
"""

MATRIX_STATS_SQL = """
WITH p AS (SELECT DISTINCT customer_id, product_id FROM purchases)
SELECT count(DISTINCT customer_id) AS buyers, count(DISTINCT product_id) AS sold_products,
       count(*) AS pairs,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 1.0 - count(*) / (count(DISTINCT customer_id) * count(DISTINCT product_id))::DOUBLE END
         AS sparsity
FROM p
"""

EMBEDDING_COUNTS_SQL = """
SELECT (SELECT count(*) FROM product_embeddings) AS product_embeddings,
       (SELECT count(*) FROM customer_embeddings) AS customer_embeddings,
       (SELECT count(*) FROM model_versions) AS model_versions
"""

DATASET_METRICS_SQL = f"""
WITH m AS (SELECT count(DISTINCT customer_id) AS b, count(DISTINCT product_id) AS s, count(*) AS pairs
           FROM (SELECT DISTINCT customer_id, product_id FROM purchases)),
t AS (SELECT (SELECT count(*) FROM products) AS total_products,
             (SELECT count(*) FROM customers) AS total_customers,
             (SELECT count(DISTINCT purchase_id) FROM purchases) AS total_purchases)
SELECT total_products, total_customers, total_purchases,
       CASE WHEN total_customers = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(
         ((200 * CAST(total_purchases AS HUGEINT) + total_customers) // (2 * total_customers)) * 0.01
         AS DECIMAL(18,2)) END AS avg_purchases_per_customer,
       CASE WHEN b * s = 0 THEN CAST(0 AS DECIMAL(10,4)) ELSE CAST(
         ((20000 * (CAST(b AS HUGEINT) * s - pairs) + b * s) // (2 * CAST(b AS HUGEINT) * s)) * 0.0001
         AS DECIMAL(10,4)) END AS matrix_sparsity,
       (SELECT max(created_at) FROM model_versions) AS last_training
FROM t, m
"""

COLD_START_REPORT_SQL = """
SELECT
  (SELECT count(*) FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM purchases))
    AS customers_without_purchases,
  (SELECT count(*) FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM customer_embeddings))
    AS customers_without_vector,
  (SELECT count(*) FROM products WHERE product_id NOT IN (SELECT product_id FROM purchases))
    AS products_unsold,
  (SELECT count(*) FROM products WHERE product_id NOT IN (SELECT product_id FROM product_embeddings))
    AS products_without_vector,
  (SELECT count(*) FROM customer_embeddings WHERE customer_id NOT IN (SELECT customer_id FROM customers))
    AS orphan_customer_vectors,
  (SELECT count(*) FROM product_embeddings WHERE product_id NOT IN (SELECT product_id FROM products))
    AS orphan_product_vectors
"""
