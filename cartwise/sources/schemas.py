"""Declared schemas of the shop tables.

Times without zone are shop-local (``TIMESTAMP_NTZ``); times with zone are UTC
instants (``TIMESTAMP``).  Money is ``DECIMAL(10,2)`` as stored and
``DECIMAL(18,2)`` once aggregated.
"""

from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("description", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("stock_quantity", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("last_login", T.TimestampNTZType()),
    T.StructField("is_active", T.BooleanType()),
])

PURCHASES = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("purchase_date", T.TimestampNTZType()),
    T.StructField("total_amount", T.DecimalType(10, 2)),
])

PURCHASE_FEED = T.StructType(PURCHASES.fields + [T.StructField("received_at", T.TimestampNTZType())])

MODEL_VERSIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("artifact_url", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("metrics", T.StringType()),
    T.StructField("dimension", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

PRODUCT_EMBEDDINGS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("model_version_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

CUSTOMER_EMBEDDINGS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("model_version_id", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

CUSTOMER_FEATURES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("total_purchases", T.LongType()),
    T.StructField("total_spent", T.DecimalType(18, 2)),
    T.StructField("avg_order_value", T.DecimalType(18, 2)),
    T.StructField("favorite_category", T.StringType()),
    T.StructField("last_purchase_date", T.TimestampNTZType()),
    T.StructField("purchase_frequency", T.DecimalType(18, 2)),
    T.StructField("updated_at", T.TimestampNTZType()),
])

RECOMMENDATIONS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("reason", T.StringType()),
])

TABLES = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "purchases": PURCHASES,
    "purchase_feed": PURCHASE_FEED,
    "model_versions": MODEL_VERSIONS,
    "product_embeddings": PRODUCT_EMBEDDINGS,
    "customer_embeddings": CUSTOMER_EMBEDDINGS,
}

# Primary key (first column) of each stored table.
PRIMARY_KEYS = {
    "products": "product_id",
    "customers": "customer_id",
    "purchases": "purchase_id",
    "model_versions": "id",
    "product_embeddings": "product_id",
    "customer_embeddings": "customer_id",
}
