"""Predicted purchases against those that followed."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.operators.repurchase import predict_repurchase

AS_OF = dt.datetime(2025, 7, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_predictions_hold_for_the_next_90_days(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    customers, purchases = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("customers", "purchases"))
    found = {r.customer_id: r.probability for r in predict_repurchase(customers, purchases, AS_OF).collect()}
    assert set(found) == {r.customer_id for r in customers.select("customer_id").collect()}
    later = purchases.where((F.col("purchase_date") >= F.lit(AS_OF)) & (F.col("purchase_date") < F.lit(AS_OF + dt.timedelta(90))))
    buyers = {r.customer_id for r in later.select("customer_id").distinct().collect()}
    probability = np.array(list(found.values()))
    outcome = np.array([c in buyers for c in found])
    assert ((probability - outcome) ** 2).mean() <= 0.1
    values, place = np.unique(probability, return_inverse=True)
    number = np.bincount(place)
    rank = (np.cumsum(number) - (number - 1) / 2)[place]
    others = (~outcome).sum()
    assert (rank[outcome].sum() - outcome.sum() * (outcome.sum() + 1) / 2) / (outcome.sum() * others) >= 0.9


def test_later_purchases_and_copies_change_nothing(spark, sf_dir):
    customers, purchases = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("customers", "purchases"))

    def predicted(rows):
        return {r.customer_id: r.probability for r in predict_repurchase(customers, rows, AS_OF).collect()}

    whole, before = predicted(purchases.union(purchases)), predicted(purchases.where(F.col("purchase_date") < F.lit(AS_OF)))
    assert all(whole[c] == pytest.approx(before[c], abs=1e-6) for c in before)
    assert predict_repurchase(customers.limit(0), purchases).count() == 0
    assert {0 <= p <= 1 for p in predicted(purchases.limit(0)).values()} == {True}
