"""How likely each customer is to buy again soon.

A logistic model learns from the purchase history itself: it looks at all customers as they were one
period before ``as_of``, and at who bought in that period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.times import DEFAULT_AS_OF, minus_days, ntz
from cartwise.operators.purchases import distinct_purchases
from cartwise.session import checkpointed

RECENT_DAYS = (15, 30, 60, 90, 180)
SECONDS_PER_DAY = 86_400.0


def _days_before(moment: dt.datetime, time: str) -> Column:
    return F.timestamp_diff("SECOND", F.col(time), ntz(moment)) / SECONDS_PER_DAY


def purchase_habits(customers: DataFrame, purchases: DataFrame, moment: dt.datetime, days: int) -> DataFrame:
    """For every customer, figures about the purchases dated before ``moment`` and the age of the account, as ``customer_id`` and ``habits``.

    ``purchases`` has one dated row per purchase.
    """
    age = _days_before(moment, "purchase_date")
    counts = [F.sum((age <= recent).cast("double")).alias(f"_last_{recent}") for recent in RECENT_DAYS]
    bought = purchases.where(F.col("purchase_date") < ntz(moment)).groupBy("customer_id").agg(
        F.count("*").cast("double").alias("_count"), F.min(age).alias("_latest"), F.max(age).alias("_first"), *counts)
    joined = _days_before(moment, "created_at")
    number = F.coalesce("_count", F.lit(0.0))
    # How overdue the next purchase is, measured by the customer's usual gap.
    gap = (F.col("_first") + 1) / F.col("_count")
    figures = {
        "number": F.log1p(number), "never": (number == 0).cast("double"), "once": (number == 1).cast("double"),
        "latest": F.log1p(F.coalesce("_latest", F.lit(0.0))), "gap": F.coalesce(F.log(gap), F.lit(0.0)),
        "overdue": F.coalesce(F.log((F.col("_latest") + 1) / gap), F.lit(0.0)),
        **{f"last_{recent}": F.log1p(F.coalesce(f"_last_{recent}", F.lit(0.0))) for recent in RECENT_DAYS},
        "account_age": F.log1p(F.greatest(F.coalesce(joined, F.lit(0.0)), F.lit(0.0))),
        "idle_age": F.when(number == 0, F.log1p(F.greatest(F.coalesce(joined, F.lit(0.0)), F.lit(0.0)))).otherwise(0.0),
        # Accounts opened after the moment, within the period or later.
        "opens_soon": F.coalesce(joined.between(-days, 0), F.lit(False)).cast("double"),
        "opens_later": F.coalesce(joined < -days, F.lit(False)).cast("double"),
    }
    rows = customers.select("customer_id", "created_at").join(bought, "customer_id", "left").select(
        "customer_id", *(column.alias(name) for name, column in figures.items()))
    return VectorAssembler(inputCols=list(figures), outputCol="habits").transform(rows).select("customer_id", "habits")


def predict_repurchase(customers: DataFrame, purchases: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """For every customer, the ``probability`` of at least one purchase in the ``days`` days from ``as_of`` on.

    Only purchases dated before ``as_of`` count, each once; undated ones are ignored.
    """
    if customers.isEmpty():
        return customers.select("customer_id", F.lit(0.0).alias("probability"))
    dated = checkpointed(distinct_purchases(purchases.where(F.col("purchase_date") < ntz(as_of))).select("customer_id", "purchase_date"))
    start = minus_days(as_of, days)
    buyers = dated.where(F.col("purchase_date") >= ntz(start)).select("customer_id", F.lit(1.0).alias("bought")).distinct()
    known = purchase_habits(customers, dated, start, days).join(buyers, "customer_id", "left").select(
        "habits", F.coalesce("bought", F.lit(0.0)).alias("label"))
    model = LogisticRegression(featuresCol="habits", regParam=1e-4, maxIter=100).fit(checkpointed(known))
    scored = model.transform(purchase_habits(customers, dated, as_of, days))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("probability"))
