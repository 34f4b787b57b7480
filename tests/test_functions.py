"""Shared helpers: distributed row numbering, exact money rounding, the CLI's job list."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from cartwise.functions.money import mean_money, monthly_rate
from cartwise.functions.ranking import with_position


def test_positions_are_dense_and_ordered_across_partitions(spark):
    ids = list(range(0, 30000, 3))
    random.Random(7).shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(17)
    rows = with_position(df, ["id"]).collect()
    got = sorted((r.position, r.id) for r in rows)
    assert [p for p, _ in got] == list(range(1, len(ids) + 1))
    assert [i for _, i in got] == sorted(ids)


def test_money_rounds_half_up_exactly(spark):
    rows = [(Decimal("0.05"), 2), (Decimal("65.00"), 3), (Decimal("0.00"), 0), (Decimal("1.00"), 8)]
    df = spark.createDataFrame(rows, "total decimal(18,2), n long")
    got = [r.m for r in df.select(mean_money(F.col("total"), F.col("n")).alias("m")).collect()]
    assert got == [Decimal("0.03"), Decimal("21.67"), Decimal("0.00"), Decimal("0.13")]


def test_monthly_rate_uses_at_least_one_month(spark):
    first, last = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 16)
    # 15 days counts as one month; 150 days (a leap February) is five; 45 days is one and a half.
    df = spark.createDataFrame([(3, first, last), (9, first, dt.datetime(2024, 5, 30)),
                                (10, first, dt.datetime(2024, 2, 15)), (2, None, None)],
                               "n long, f timestamp_ntz, l timestamp_ntz")
    got = [r.r for r in df.select(monthly_rate(F.col("n"), F.col("f"), F.col("l")).alias("r")).collect()]
    assert got == [Decimal("3.00"), Decimal("1.80"), Decimal("6.67"), Decimal("0.00")]


def test_cli_lists_every_job():
    from cartwise.__main__ import job_names
    names = job_names()
    assert "recommend_hybrid" in names and "stream_purchase_ingest" in names
    assert not any(n.startswith("_") for n in names)
