"""Customer vectors in two spaces.

*Purchase space*: a buyer's summed quantities over sold products, scaled to
unit length and kept long (one row per bought product), so its width can
grow with the catalog.  *Preference space*: the weighted mean of the stored
text vectors of the products a customer bought, scaled to unit length.

Vectors are summed position by position in one aggregation, which runs
partial-then-final, so no customer's purchases gather in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.times import DEFAULT_AS_OF, ntz
from cartwise.operators.purchases import distinct_purchases, interactions


def purchase_embeddings_cf(purchases: DataFrame, dim: int | None = None) -> DataFrame:
    """Unit-length purchase-space vectors in long form: (customer_id, product_id, weight).

    With ``dim`` set, only the ``dim`` smallest sold product ids are kept
    (the fixed-width variant); buyers of none of them get no rows.
    """
    inter = interactions(purchases)
    if dim is not None:
        kept = inter.select("product_id").distinct().orderBy("product_id").limit(int(dim))
        inter = inter.join(F.broadcast(kept), "product_id", "left_semi")
    norms = inter.groupBy("customer_id").agg(
        F.sqrt(F.sum(F.col("quantity").cast("double") * F.col("quantity"))).alias("norm"))
    return inter.join(norms, "customer_id").select(
        "customer_id", "product_id", (F.col("quantity") / F.col("norm")).alias("weight"))


def latest_version(product_embeddings: DataFrame) -> int | None:
    """The newest model version present among the stored product vectors."""
    return product_embeddings.agg(F.max("model_version_id")).first()[0]


def weighted_sum_vectors(weights: DataFrame, product_embeddings: DataFrame, version: int) -> DataFrame:
    """Weighted sum of product vectors per customer, as (customer_id, total).

    ``weights`` has (customer_id, product_id, w); products without a vector of
    ``version`` are skipped, and customers left with none get no row.
    """
    vecs = product_embeddings.where(F.col("model_version_id") == F.lit(version)).select("product_id", "embedding")
    length = vecs.agg(F.max(F.size("embedding"))).first()[0] or 0
    names = [f"_{i}" for i in range(length)]
    sums = weights.join(vecs, "product_id").groupBy("customer_id").agg(F.count("*"), *[
        F.sum(F.col("w") * F.get("embedding", F.lit(i)).cast("double")).alias(name) for i, name in enumerate(names)])
    # Positions beyond a customer's longest product vector have no sum.
    return sums.select("customer_id", F.array_compact(F.array(*names).cast("array<double>")).alias("total")).where(F.size("total") > 0)


def unit_vectors(sums: DataFrame, version: int) -> DataFrame:
    """Summed vectors scaled to unit length; zero vectors stay as they are."""
    norm = F.sqrt(F.aggregate("total", F.lit(0.0), lambda square, x: square + x * x))
    return (sums.withColumn("norm", norm)
            .select("customer_id", F.transform("total", lambda x: F.when(F.col("norm") > 0, x / F.col("norm")).otherwise(0.0))
                    .alias("embedding"), F.lit(version).cast("long").alias("model_version_id")))


def weighted_mean_vectors(weights: DataFrame, product_embeddings: DataFrame, version: int) -> DataFrame:
    """Normalised weighted mean of product vectors per customer; ``weights`` as in :func:`weighted_sum_vectors`."""
    return unit_vectors(weighted_sum_vectors(weights, product_embeddings, version), version)


def preference_embeddings(purchases: DataFrame, product_embeddings: DataFrame, version: int | None = None,
                          weight_by_quantity: bool = False) -> DataFrame:
    """Text-space customer vectors from the stored product vectors of one version.

    A bought product weighs its summed quantity, or 1 per distinct product.
    """
    if version is None:
        version = latest_version(product_embeddings)
    inter = interactions(purchases)
    w = F.col("quantity").cast("double") if weight_by_quantity else F.lit(1.0)
    weights = inter.select("customer_id", "product_id", w.alias("w"))
    return weighted_mean_vectors(weights, product_embeddings, version)


def recency_weighted_preference_embeddings(purchases: DataFrame, product_embeddings: DataFrame,
                                           version: int | None = None, half_life_days: float = 90.0,
                                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Preference vectors where a purchase's weight halves every ``half_life_days`` before ``as_of``.

    Each dated purchase row weighs ``quantity * 0.5 ** (age_days / half_life_days)``;
    purchases dated after ``as_of`` count as new.  Undated rows carry no age and
    are left out.
    """
    if version is None:
        version = latest_version(product_embeddings)
    dated = distinct_purchases(purchases).where(F.col("purchase_date").isNotNull())
    age_days = F.greatest(F.timestamp_diff("SECOND", F.col("purchase_date"), ntz(as_of)), F.lit(0)) / 86400.0
    decay = F.pow(F.lit(0.5), age_days / F.lit(float(half_life_days)))
    weights = (dated.select("customer_id", "product_id", (F.col("quantity") * decay).alias("w"))
               .groupBy("customer_id", "product_id").agg(F.sum("w").alias("w")))
    return weighted_mean_vectors(weights, product_embeddings, version)


def customer_vector_drift(customer_embeddings: DataFrame, purchases: DataFrame, product_embeddings: DataFrame,
                          threshold: float = 0.05) -> DataFrame:
    """How far each stored customer vector is from one recomputed from the current history.

    The fresh vector is the quantity-weighted preference vector over the
    newest product vectors.  ``drift`` is the Euclidean distance between the
    two when their lengths match (NULL otherwise); customers whose stored
    vector has no fresh counterpart, or drifts by more than ``threshold``, are
    marked ``stale``.  A refresh can then rewrite only the stale rows.
    """
    fresh = preference_embeddings(purchases, product_embeddings, weight_by_quantity=True).select(
        "customer_id", F.col("embedding").alias("fresh"), F.col("model_version_id").alias("fresh_version"))
    stored = customer_embeddings.select("customer_id", F.col("embedding").alias("stored"),
                                        F.col("model_version_id").alias("stored_version"))
    same = F.size("stored") == F.size("fresh")
    drift = F.when(same, F.sqrt(F.aggregate(
        F.zip_with("stored", "fresh", lambda a, b: (a.cast("double") - b) * (a.cast("double") - b)),
        F.lit(0.0), lambda acc, x: acc + x)))
    return stored.join(fresh, "customer_id", "left").select(
        "customer_id", "stored_version", "fresh_version", drift.alias("drift"),
        (F.col("fresh").isNull() | ~same | (drift > F.lit(float(threshold)))).alias("stale"))


# ------------------------------------------------- the same results as DuckDB SQL

PURCHASE_EMBEDDINGS_CF_SQL = """
WITH i AS (SELECT customer_id, product_id, sum(quantity) AS q FROM (SELECT DISTINCT * FROM purchases)
           GROUP BY customer_id, product_id)
SELECT customer_id, product_id, q / sqrt(sum(q * q) OVER (PARTITION BY customer_id)) AS weight FROM i
"""


def preference_embeddings_sql(weight_by_quantity: bool = False) -> str:
    w = "i.q" if weight_by_quantity else "1.0"
    return f"""
WITH ver AS (SELECT max(model_version_id) AS v FROM product_embeddings),
pv AS (SELECT product_id, CAST(embedding AS DOUBLE[]) AS e FROM product_embeddings
       WHERE model_version_id = (SELECT v FROM ver)),
i AS (SELECT customer_id, product_id, sum(quantity) AS q FROM (SELECT DISTINCT * FROM purchases)
      GROUP BY customer_id, product_id),
x AS (SELECT i.customer_id, {w} AS w, generate_subscripts(pv.e, 1) AS idx, unnest(pv.e) AS val
      FROM i JOIN pv USING (product_id)),
s AS (SELECT customer_id, idx, sum(w * val) AS s FROM x GROUP BY customer_id, idx),
n AS (SELECT customer_id, sqrt(sum(s * s)) AS norm FROM s GROUP BY customer_id)
SELECT s.customer_id, list(CASE WHEN n.norm > 0 THEN s.s / n.norm ELSE 0.0 END ORDER BY s.idx) AS embedding,
       (SELECT v FROM ver) AS model_version_id
FROM s JOIN n USING (customer_id) GROUP BY s.customer_id
"""


PREFERENCE_EMBEDDINGS_SQL = preference_embeddings_sql()

CUSTOMER_VECTOR_DRIFT_SQL = f"""
WITH fresh AS ({preference_embeddings_sql(True)})
SELECT c.customer_id, c.model_version_id AS stored_version, f.model_version_id AS fresh_version,
       CASE WHEN len(c.embedding) = len(f.embedding)
            THEN list_distance(CAST(c.embedding AS DOUBLE[]), f.embedding) END AS drift,
       f.embedding IS NULL OR len(c.embedding) <> len(f.embedding)
         OR list_distance(CAST(c.embedding AS DOUBLE[]), f.embedding) > 0.05 AS stale
FROM customer_embeddings c LEFT JOIN fresh f USING (customer_id)
"""
