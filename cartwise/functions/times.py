"""Timestamp literals for ``as_of`` parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2025, 10, 1)


def _text(value: dt.datetime | str) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(value)


def ntz(value: dt.datetime | str) -> Column:
    """A shop-local timestamp literal (``TIMESTAMP_NTZ``)."""
    return F.lit(_text(value)).cast("timestamp_ntz")


def utc(value: dt.datetime) -> Column:
    """A UTC instant literal (``TIMESTAMP``) for a naive datetime read as UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    micros = (value - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def minus_days(value: dt.datetime, days: int) -> dt.datetime:
    return value - dt.timedelta(days=days)
