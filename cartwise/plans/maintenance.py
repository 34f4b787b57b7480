"""Table maintenance: snapshot ingest, cascading deletes, vector upserts, the model
registry, retraining and the stored recommendation lists.

Every job writes new snapshots into a :class:`~cartwise.sources.store.Store`
and publishes them together at the end, so readers see either the old tables
or all of the new ones.  Nothing is overwritten in place.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.functions.frames import attach
from cartwise.functions.ranking import with_position
from cartwise.functions.times import ntz, utc
from cartwise.operators import quality
from cartwise.operators.analytics import customer_features, matrix_stats
from cartwise.operators.customer_vectors import (preference_embeddings, purchase_embeddings_cf,
                                                 weighted_mean_vectors)
from cartwise.operators.ivf import IvfIndex, update_index
from cartwise.operators.purchases import distinct_purchases, interactions
from cartwise.operators.recommend import ScoreTables
from cartwise.operators.text_vectors import DEFAULT_DIM, DEFAULT_MAX_FEATURES, product_tfidf_embeddings
from cartwise.session import checkpointed
from cartwise.sources.schemas import MODEL_VERSIONS, PRIMARY_KEYS, TABLES
from cartwise.sources.store import Store

DEFAULT_AS_OF_UTC = dt.datetime(2025, 10, 1)

STORE_SCHEMA = T.StructType([
    T.StructField("strategy", T.StringType()),
    T.StructField("limit", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("reason", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("expires_at", T.TimestampType()),
])
STORE_COLUMNS = tuple(STORE_SCHEMA.fieldNames())


def _count_table(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    return attach(b, a).select(F.lit(name).alias("table_name"), "rows_before",
                               (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after")


def _publish_and_count(store: Store, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    paths = {name: store.write(name, df) for name, df in after.items()}
    store.publish(paths)
    out = None
    for name, df in before.items():
        row = _count_table(name, df, store.spark.read.parquet(paths[name]))
        out = row if out is None else out.unionByName(row)
    return out


# ----------------------------------------------------------------- ingest

def ingest_snapshot(store: Store, products: DataFrame, customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Check the three tables, publish the clean ones and the quarantine together; return clean purchases."""
    parts = quality.check_snapshot(products, customers, purchases)
    paths = {name: store.write(name, df) for name, df in parts.items()}
    store.publish(paths)
    return store.read("purchases")


# ---------------------------------------------------------------- deletes

def cascade_delete_customers(store: Store, keys: DataFrame, customers: DataFrame, purchases: DataFrame,
                             customer_embeddings: DataFrame) -> DataFrame:
    """Remove customers with their purchases and stored vectors; report rows per table."""
    keys = keys.select("customer_id").distinct()
    before = {"customers": customers, "purchases": purchases, "customer_embeddings": customer_embeddings}
    after = {name: df.join(keys, "customer_id", "left_anti") for name, df in before.items()}
    return _publish_and_count(store, before, after)


def cascade_delete_products(store: Store, keys: DataFrame, products: DataFrame, purchases: DataFrame,
                            product_embeddings: DataFrame) -> DataFrame:
    """Remove products with their purchases and stored vectors; report rows per table."""
    keys = keys.select("product_id").distinct()
    before = {"products": products, "purchases": purchases, "product_embeddings": product_embeddings}
    after = {name: df.join(keys, "product_id", "left_anti") for name, df in before.items()}
    return _publish_and_count(store, before, after)


def cascade_delete_model_version(store: Store, version: int, model_versions: DataFrame,
                                 product_embeddings: DataFrame, customer_embeddings: DataFrame) -> DataFrame:
    """Remove a registry row and every stored vector trained under it."""
    before = {"model_versions": model_versions, "product_embeddings": product_embeddings,
              "customer_embeddings": customer_embeddings}
    after = {
        "model_versions": model_versions.where(~(F.col("id") == F.lit(version)) | F.col("id").isNull()),
        "product_embeddings": product_embeddings.where(
            ~(F.col("model_version_id") == F.lit(version)) | F.col("model_version_id").isNull()),
        "customer_embeddings": customer_embeddings.where(
            ~(F.col("model_version_id") == F.lit(version)) | F.col("model_version_id").isNull()),
    }
    return _publish_and_count(store, before, after)


# --------------------------------------------------------------- accounts

def merge_duplicate_accounts(store: Store, customers: DataFrame, purchases: DataFrame,
                             customer_embeddings: DataFrame) -> DataFrame:
    """Merge accounts with the same email address into the one with the smallest id.

    Addresses are compared, and stored, without white space around them and in lower case; accounts
    with an empty or missing address stay alone.  Purchases move to the remaining account, vectors of
    merged-away accounts go.  Returns the remaining accounts with ``merged_accounts`` (accounts in
    the group) and ``purchase_rows`` (distinct purchases of the group).
    """
    cleaned = customers.withColumn("email", F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")))
    known = cleaned.where("email <> ''")
    groups = known.groupBy("email").agg(F.min("customer_id").alias("kept_id"), F.count(F.lit(1)).alias("merged_accounts"))
    groups = groups.where("merged_accounts > 1")
    moved = checkpointed(known.join(groups, "email").where("customer_id <> kept_id").select("customer_id", "kept_id"))
    remaining = cleaned.join(moved, "customer_id", "left_anti").select(*customers.columns)
    owner = F.coalesce("kept_id", "customer_id").alias("customer_id")
    paths = {
        "customers": store.write("customers", remaining),
        "purchases": store.write("purchases", purchases.join(moved, "customer_id", "left").select(
            *[owner if name == "customer_id" else F.col(name) for name in purchases.columns])),
        "customer_embeddings": store.write("customer_embeddings", customer_embeddings.join(moved, "customer_id", "left_anti")),
    }
    store.publish(paths)
    sizes = moved.groupBy(F.col("kept_id").alias("customer_id")).agg((F.count(F.lit(1)) + 1).alias("merged_accounts"))
    bought = distinct_purchases(store.read("purchases")).groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchase_rows"))
    return (store.read("customers").join(sizes, "customer_id", "left").join(bought, "customer_id", "left")
            .select(*customers.columns, F.coalesce("merged_accounts", F.lit(1)).cast("long").alias("merged_accounts"),
                    F.coalesce("purchase_rows", F.lit(0)).cast("long").alias("purchase_rows")))


# ---------------------------------------------------------------- upserts

def next_version(model_versions: DataFrame) -> int:
    """One more than the largest registry id, or 1 for an empty registry."""
    top = model_versions.agg(F.max("id")).first()[0]
    return 1 if top is None else int(top) + 1


def upsert_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` replace rows of ``old`` with the same key; the rest stay as stored."""
    return old.join(new.select(key), key, "left_anti").unionByName(new.select(*old.columns))


def upsert_product_embeddings(store: Store, product_embeddings: DataFrame, new_vectors: DataFrame,
                              version: int, as_of: dt.datetime = DEFAULT_AS_OF_UTC) -> DataFrame:
    new = new_vectors.select("product_id", F.col("embedding").cast("array<float>").alias("embedding"),
                             F.lit(version).cast("long").alias("model_version_id"), utc(as_of).alias("created_at"))
    path = store.write("product_embeddings", upsert_by_key(product_embeddings, new, "product_id"))
    store.publish({"product_embeddings": path})
    return store.read("product_embeddings")


def upsert_customer_embeddings(store: Store, customer_embeddings: DataFrame, new_vectors: DataFrame,
                               version: int, as_of: dt.datetime = DEFAULT_AS_OF_UTC) -> DataFrame:
    new = new_vectors.select("customer_id", F.col("embedding").cast("array<float>").alias("embedding"),
                             F.lit(version).cast("long").alias("model_version_id"), utc(as_of).alias("updated_at"))
    path = store.write("customer_embeddings", upsert_by_key(customer_embeddings, new, "customer_id"))
    store.publish({"customer_embeddings": path})
    return store.read("customer_embeddings")


# --------------------------------------------------------------- registry

def registry_row(spark: SparkSession, version: int, name: str, dimension: int, params: dict | None,
                 metrics: DataFrame | dict | None, artifact_url: str | None, as_of: dt.datetime) -> DataFrame:
    """One registry row; empty settings or metrics are stored as NULL."""
    if dimension is None or dimension <= 0:
        raise ValueError(f"dimension must be positive, got {dimension}")
    params_json = json.dumps(params, sort_keys=True) if params else None
    row = spark.range(1).select(
        F.lit(version).cast("long").alias("id"), F.lit(name).alias("name"),
        F.lit(artifact_url).cast("string").alias("artifact_url"), F.lit(params_json).cast("string").alias("params"),
        F.lit(int(dimension)).alias("dimension"), utc(as_of).alias("created_at"))
    if isinstance(metrics, DataFrame):
        row = attach(row, metrics.select(F.to_json(F.struct(*metrics.columns)).alias("metrics")))
    else:
        row = row.withColumn("metrics", F.lit(json.dumps(metrics, sort_keys=True) if metrics else None)
                             .cast("string"))
    return row.select(*MODEL_VERSIONS.fieldNames())


def log_model_version(store: Store, model_versions: DataFrame, name: str, dimension: int,
                      params: dict | None = None, metrics: DataFrame | dict | None = None,
                      artifact_url: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF_UTC) -> DataFrame:
    """Append exactly one registry row (id = largest + 1) and return the registry."""
    row = registry_row(store.spark, next_version(model_versions), name, dimension, params, metrics, artifact_url,
                       as_of)
    path = store.write("model_versions", model_versions.select(*MODEL_VERSIONS.fieldNames()).unionByName(row))
    store.publish({"model_versions": path})
    return store.read("model_versions")


# -------------------------------------------------------------- retraining

def retrain_models(store: Store, products: DataFrame, purchases: DataFrame, model_versions: DataFrame,
                   as_of: dt.datetime = DEFAULT_AS_OF_UTC, max_features: int = DEFAULT_MAX_FEATURES,
                   dim: int = DEFAULT_DIM) -> DataFrame:
    """Train product text vectors and both customer spaces under a new version, then publish.

    A run that stopped part-way is completed by a rerun, which picks the same version, because the
    registry row is appended last.  Vectors, registry and cleared recommendation lists
    are published together, so no list of an older model outlives it.
    """
    spark = store.spark
    version = next_version(model_versions)
    run = f"retrain-{version}"
    if store.is_published(run):
        raise FileExistsError(f"model version {version} is published already")
    product_vectors = product_tfidf_embeddings(products, version, max_features=max_features, dim=dim).select(
        "product_id", F.col("embedding").cast("array<float>").alias("embedding"), "model_version_id",
        utc(as_of).alias("created_at"))
    paths = {"product_embeddings": store.write("product_embeddings", product_vectors)}
    written = spark.read.parquet(paths["product_embeddings"])
    purchase_space = purchase_embeddings_cf(purchases).withColumn("model_version_id", F.lit(version).cast("long"))
    paths["customer_purchase_vectors"] = store.write("customer_purchase_vectors", purchase_space)
    weights = interactions(purchases).select("customer_id", "product_id",
                                             F.col("quantity").cast("double").alias("w"))
    preference = weighted_mean_vectors(weights, written, version).select(
        "customer_id", F.col("embedding").cast("array<float>").alias("embedding"), "model_version_id",
        utc(as_of).alias("updated_at"))
    paths["customer_embeddings"] = store.write("customer_embeddings", preference)
    stats = matrix_stats(purchases).first()
    params = {"max_features": max_features, "bigrams": True, "purchase_dimension": stats["sold_products"]}
    metrics = stats.asDict()
    registry = model_versions.select(*MODEL_VERSIONS.fieldNames()).unionByName(
        registry_row(spark, version, "hybrid_recommender", dim, params, metrics, None, as_of))
    paths["model_versions"] = store.write("model_versions", registry)
    paths["recommendations"] = store.write("recommendations", spark.createDataFrame([], STORE_SCHEMA))
    store.publish(paths, run)
    out = attach(attach(
        spark.read.parquet(paths["product_embeddings"]).agg(F.count(F.lit(1)).alias("product_vectors")),
        spark.read.parquet(paths["customer_purchase_vectors"]).agg(
            F.count_distinct("customer_id").alias("purchase_space_customers"))),
        spark.read.parquet(paths["customer_embeddings"]).agg(F.count(F.lit(1)).alias("preference_customers")))
    return out.select(F.lit(version).cast("long").alias("model_version_id"), F.lit(int(dim)).alias("dimension"),
                      "product_vectors", "purchase_space_customers", "preference_customers",
                      F.lit(float(stats["sparsity"])).alias("sparsity"))


# ------------------------------------------------------ recommendation store

def stored_lists(store: Store) -> DataFrame:
    """The published recommendation lists, or an empty store."""
    if "recommendations" in store.current()["tables"]:
        return store.read("recommendations", STORE_SCHEMA)
    return store.spark.createDataFrame([], STORE_SCHEMA)


def materialize_recommendations(store: Store, tables: ScoreTables, strategy: str = "hybrid", limit: int = 5,
                                as_of: dt.datetime = DEFAULT_AS_OF_UTC, ttl: int = 300) -> DataFrame:
    """Serve fresh stored lists; recompute missing, empty or expired ones, and score those customers alone."""
    current = stored_lists(store)
    mine = (F.col("strategy") == F.lit(strategy)) & (F.col("limit") == F.lit(int(limit)))
    others = current.where(~mine)
    fresh = current.where(mine & (F.col("expires_at") > utc(as_of)))
    stale = checkpointed(tables.customers.select("customer_id").join(fresh.select("customer_id").distinct(), "customer_id",
                                                                      "left_anti"))
    if stale.isEmpty():
        return current
    wanted = tables if fresh.isEmpty() else tables.for_customers(stale)
    after = others.unionByName(fresh).unionByName(stored_rows(wanted.lists(strategy, limit), strategy, limit, as_of, ttl))
    path = store.write("recommendations", after.select(*STORE_COLUMNS))
    store.publish({"recommendations": path})
    return store.read("recommendations", STORE_SCHEMA)


def stored_rows(lists: DataFrame, strategy: str, limit: int, as_of: dt.datetime, ttl: int) -> DataFrame:
    """Recommendation lists as rows of the store, valid for ``ttl`` seconds from ``as_of``."""
    return lists.select(
        F.lit(strategy).alias("strategy"), F.lit(int(limit)).alias("limit"), "customer_id", "rank", "product_id", "score",
        "reason", utc(as_of).alias("created_at"),
        (utc(as_of) + F.make_dt_interval(secs=F.lit(int(ttl)))).alias("expires_at"))


def invalidate_recommendations(store: Store, customer_ids: DataFrame | None = None) -> DataFrame:
    """Drop stored lists of the given customers (all lists when ``customer_ids`` is None)."""
    current = stored_lists(store)
    if customer_ids is None:
        after = current.limit(0)
    else:
        after = current.join(customer_ids.select("customer_id").distinct(), "customer_id", "left_anti")
    path = store.write("recommendations", after.select(*STORE_COLUMNS))
    store.publish({"recommendations": path})
    return store.read("recommendations", STORE_SCHEMA)


def rebuild_customer_features(store: Store, customers: DataFrame, products: DataFrame, purchases: DataFrame,
                              as_of: dt.datetime) -> DataFrame:
    """Rebuild every customer's features and publish them as one complete snapshot."""
    features = customer_features(customers, products, purchases, as_of)
    path = store.write("customer_features", features)
    store.publish({"customer_features": path})
    return store.read("customer_features")


def preference_for_upsert(purchases: DataFrame, product_embeddings: DataFrame) -> DataFrame:
    """Quantity-weighted preference vectors over the newest stored product vectors."""
    return preference_embeddings(purchases, product_embeddings, weight_by_quantity=True)


# ---------------------------------------------------------- vector index

INDEX_TABLES = ("index_lists", "index_centroids", "index_vectors")


def publish_index(store: Store, index: IvfIndex, vectors: DataFrame) -> None:
    """Publish an index over product ``vectors`` (product_id, vec): its lists, its centroids and the vectors."""
    frames = dict(zip(INDEX_TABLES, (index.assignments, index.centroids, vectors)))
    store.publish({name: store.write(name, frame) for name, frame in frames.items()})


def index_new_products(store: Store, products: DataFrame) -> DataFrame:
    """Take the text vectors of products that the published index lacks into it, and publish the result.

    Returns ``product_id``, ``list_id``, ``centroid_distance`` and ``previous_list_id``, which is null for new products.
    """
    lists, centroids, vectors = map(store.read, INDEX_TABLES)
    new = product_tfidf_embeddings(products).join(lists, "product_id", "left_anti").select(
        "product_id", F.col("embedding").cast("array<float>").alias("vec"))
    batch = checkpointed(new)
    index = update_index(IvfIndex(lists, centroids, "product_id", 0), vectors, batch)
    publish_index(store, index, vectors.join(batch, "product_id", "left_anti").unionByName(batch))
    before = lists.select("product_id", F.col("list_id").alias("previous_list_id"))
    return store.read("index_lists").join(before, "product_id", "left").select(
        "product_id", "list_id", "centroid_distance", "previous_list_id")


# ------------------------------------------------------------- appending

# Column defaults of the source schema, applied to rows that leave a column out.
COLUMN_DEFAULTS = {
    "products": {"stock_quantity": 0},
    "customers": {"is_active": True},
}
# Columns stamped with the time of the append when left out.
STAMPED = {
    "products": ("created_at", "updated_at"),
    "customers": ("created_at",),
    "purchases": ("purchase_date",),
}


def append_rows(store: Store, table: str, existing: DataFrame, rows: DataFrame,
                as_of: dt.datetime = DEFAULT_AS_OF_UTC) -> DataFrame:
    """Append rows to a table with its column defaults and new serial ids; publish the result.

    Absent columns take the schema default (stock 0, active true), times take
    ``as_of``, and rows without an id are numbered above every stored and given id,
    in a distributed way (per-partition counts, no single-task window).  A given id that is
    stored already or given twice raises an error before anything is written.
    """
    schema = TABLES[table]
    key = PRIMARY_KEYS[table]
    filled = rows
    for field in schema.fields:
        if field.name in filled.columns:
            continue
        if field.name in COLUMN_DEFAULTS.get(table, {}):
            value = F.lit(COLUMN_DEFAULTS[table][field.name])
        elif field.name in STAMPED.get(table, ()):
            value = ntz(as_of)
        else:
            value = F.lit(None)
        filled = filled.withColumn(field.name, value.cast(field.dataType))
    filled = filled.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    given = filled.select(key).where(F.col(key).isNotNull())
    repeated = given.groupBy(key).count().where("count > 1").select(key)
    if not repeated.unionByName(given.join(existing.select(key), key, "left_semi")).isEmpty():
        raise ValueError(f"a given {key} is already stored or given twice; nothing was added")
    taken = existing.select(key).unionByName(filled.select(key))
    top = taken.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
    missing = filled.where(F.col(key).isNull()).drop(key).withColumn("_order", F.monotonically_increasing_id())
    numbered = attach(with_position(missing, ["_order"], "_pos"), top).withColumn(
        key, (F.col("_top") + F.col("_pos")).cast("long"))
    new = filled.where(F.col(key).isNotNull()).unionByName(numbered.select(*schema.fieldNames()))
    path = store.write(table, existing.select(*schema.fieldNames()).unionByName(new))
    store.publish({table: path})
    return store.read(table)


# ------------------------------------------------- the same results as DuckDB SQL

def _removal_counts_sql(table: str, keep: str) -> str:
    return (f"SELECT '{table}' AS table_name, count(*) AS rows_before, "
            f"count(*) FILTER (WHERE NOT coalesce({keep}, true)) AS rows_removed, "
            f"count(*) FILTER (WHERE coalesce({keep}, true)) AS rows_after FROM {table}")


_INACTIVE = "(SELECT customer_id FROM customers WHERE is_active = false)"
CASCADE_DELETE_CUSTOMERS_SQL = "\nUNION ALL\n".join(
    _removal_counts_sql(t, f"customer_id NOT IN {_INACTIVE}")
    for t in ("customers", "purchases", "customer_embeddings"))

CASCADE_DELETE_MODEL_VERSION_SQL = "\nUNION ALL\n".join([
    _removal_counts_sql("model_versions", "id <> 3"),
    _removal_counts_sql("product_embeddings", "model_version_id <> 3"),
    _removal_counts_sql("customer_embeddings", "model_version_id <> 3")])

_SOLD_OUT = "(SELECT product_id FROM products WHERE stock_quantity = 0)"
CASCADE_DELETE_PRODUCTS_SQL = "\nUNION ALL\n".join(
    _removal_counts_sql(t, f"product_id NOT IN {_SOLD_OUT}") for t in ("products", "purchases", "product_embeddings"))

MERGE_DUPLICATE_ACCOUNTS_SQL = r"""
WITH c AS (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM customers),
g AS (SELECT *, min(customer_id) OVER same AS kept, count(*) OVER same AS n FROM c
      WINDOW same AS (PARTITION BY e, CASE WHEN e = '' THEN customer_id END)),
b AS (SELECT kept, count(DISTINCT purchase_id) AS rows FROM purchases JOIN g USING (customer_id) GROUP BY kept)
SELECT customer_id, e AS email, name, created_at, last_login, is_active, n AS merged_accounts,
       coalesce(b.rows, 0) AS purchase_rows
FROM g LEFT JOIN b USING (kept) WHERE customer_id = kept
"""

_NEXT_VERSION = "(SELECT coalesce(max(id), 0) + 1 FROM model_versions)"
_AS_OF_UTC = "TIMESTAMPTZ '2025-10-01 00:00:00+00'"


def _upsert_product_sql() -> str:
    from cartwise.operators.text_vectors import PRODUCT_TFIDF_EMBEDDINGS_SQL
    return f"""
WITH new AS (SELECT product_id, CAST(embedding AS FLOAT[]) AS embedding, {_NEXT_VERSION} AS model_version_id,
                    {_AS_OF_UTC} AS created_at FROM ({PRODUCT_TFIDF_EMBEDDINGS_SQL}))
SELECT * FROM new UNION ALL
SELECT * FROM product_embeddings WHERE product_id NOT IN (SELECT product_id FROM new)
"""


def _upsert_customer_sql() -> str:
    from cartwise.operators.customer_vectors import preference_embeddings_sql
    return f"""
WITH new AS (SELECT customer_id, CAST(embedding AS FLOAT[]) AS embedding, {_NEXT_VERSION} AS model_version_id,
                    {_AS_OF_UTC} AS updated_at FROM ({preference_embeddings_sql(True)}))
SELECT * FROM new UNION ALL
SELECT * FROM customer_embeddings WHERE customer_id NOT IN (SELECT customer_id FROM new)
"""


UPSERT_PRODUCT_EMBEDDINGS_SQL = _upsert_product_sql()
UPSERT_CUSTOMER_EMBEDDINGS_SQL = _upsert_customer_sql()

RETRAIN_MODELS_SQL = f"""
WITH p AS (SELECT DISTINCT customer_id, product_id FROM purchases),
m AS (SELECT count(DISTINCT customer_id) AS b, count(DISTINCT product_id) AS s, count(*) AS n FROM p)
SELECT {_NEXT_VERSION} AS model_version_id, 128 AS dimension, (SELECT count(*) FROM products) AS product_vectors,
       (SELECT count(DISTINCT customer_id) FROM purchases) AS purchase_space_customers,
       (SELECT count(DISTINCT customer_id) FROM purchases WHERE product_id IN (SELECT product_id FROM products))
         AS preference_customers,
       CASE WHEN m.n = 0 THEN 0.0 ELSE 1.0 - m.n / (m.b * m.s)::DOUBLE END AS sparsity
FROM m
"""


def _store_rows_sql(lists: str, strategy: str, limit: int) -> str:
    return f"""SELECT '{strategy}' AS strategy, {limit} AS "limit", customer_id, rank, product_id, score, reason,
       {_AS_OF_UTC} AS created_at, {_AS_OF_UTC} + INTERVAL 300 SECOND AS expires_at FROM ({lists})"""


def _materialize_sql() -> str:
    from cartwise.operators.recommend import hybrid_lists_sql
    return _store_rows_sql(hybrid_lists_sql(5), "hybrid", 5)


def _invalidate_sql() -> str:
    from cartwise.operators.recommend import RECOMMEND_POPULAR_SQL
    return (f"SELECT * FROM ({_store_rows_sql(RECOMMEND_POPULAR_SQL, 'popular', 5)}) WHERE customer_id NOT IN "
            f"(SELECT customer_id FROM purchase_feed WHERE customer_id IS NOT NULL)")


MATERIALIZE_RECOMMENDATIONS_SQL = _materialize_sql()
INVALIDATE_RECOMMENDATIONS_SQL = _invalidate_sql()
