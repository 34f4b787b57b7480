"""Small DataFrame combinators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fields(one_row: DataFrame) -> list[Column]:
    """The columns of a one-row aggregate as scalar-subquery expressions.

    One struct-valued subquery carries all columns; Spark plans it once and
    reuses it for every field, and no join is needed to attach it.
    """
    packed = one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("_row")).scalar()
    return [packed.getField(c).alias(c) for c in one_row.columns]


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``."""
    return df.select("*", *_fields(one_row))


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates into one row."""
    cols = [col for frame in frames for col in _fields(frame)]
    return frames[0].sparkSession.range(1).select(*cols)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """The rows of one or more tables with the same column names."""
    return reduce(DataFrame.unionByName, frames)
