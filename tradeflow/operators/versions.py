"""Pick one version per trade id without sorting whole groups.

Both selections are hash aggregations of a struct whose leading fields carry
the ordering, so Spark combines them map-side: a trade id that appears in a
third of all rows still reaches the final aggregation as one partial row per
task, never as one huge group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ("enqueued_time", "partition_id", "sequence_number")


def _pick(df: DataFrame, key: str, order, agg) -> DataFrame:
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    picked = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(agg(packed).alias("_v")))
    return picked.select(key, *[F.col("_v")[c].alias(c) for c in (*order, *rest)])


def latest_version(df: DataFrame, key: str = "tradeId", order=ORDER) -> DataFrame:
    """The row with the greatest ``order`` tuple per non-null ``key``."""
    return _pick(df, key, order, F.max)


def first_delivery(df: DataFrame, key: str = "tradeId", order=ORDER) -> DataFrame:
    """The row with the least ``order`` tuple per non-null ``key``."""
    return _pick(df, key, order, F.min)
