"""Exact money and rate arithmetic, rounded half up.

Quotients are taken on decimals with 18 fractional digits, far finer than the
smallest gap between a quotient and a rounding boundary, so rounding to cents
is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
THIRTY_DAYS_SECONDS = 30 * 86400
_FINE = "decimal(38,18)"
_WHOLE = "decimal(20,0)"


def mean_money(total: Column, n: Column) -> Column:
    """Mean of a decimal sum over ``n`` rows, rounded half up to cents; 0 when ``n`` is 0."""
    safe_n = F.when(n > 0, n).otherwise(F.lit(1)).cast(_WHOLE)
    mean = F.round(total.cast(_FINE) / safe_n, 2)
    return F.when(n > 0, mean).otherwise(F.lit(0)).cast(MONEY)


def monthly_rate(n: Column, first: Column, last: Column) -> Column:
    """``n`` divided by the span in 30-day months (at least one), half up to 2 decimals.

    Computed as ``n * 2592000 / max(span_seconds, 2592000)``; 0 when there is no
    dated purchase.
    """
    span = F.timestamp_diff("SECOND", first, last).cast(_WHOLE)
    seconds = F.greatest(span, F.lit(THIRTY_DAYS_SECONDS).cast(_WHOLE))
    numer = (n.cast("long") * F.lit(THIRTY_DAYS_SECONDS)).cast(_FINE)
    rate = F.round(numer / seconds, 2)
    return F.when(last.isNull(), F.lit(0)).otherwise(rate).cast(MONEY)
