"""Dispositions and route columns for flagged and unflagged trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.routing import (QUARANTINE_DB, disposition, normalize_name,
                                         route_collection, route_db, unroutable)


def assign_disposition(flagged: DataFrame, illegal_col: str = "is_illegal") -> DataFrame:
    """Add ``disposition``, ``route_db`` and ``route_collection``.

    Alerts need no routing keys; routed rows never land in the reserved
    ``alerts`` or ``quarantine`` databases. Trade columns keep their raw values.
    """
    cls = normalize_name("assetClass")
    sysn = normalize_name("tradeCaptureSystem")
    disp = disposition(illegal_col, cls, sysn)
    return (flagged.withColumn("disposition", disp)
            .withColumn("route_db", route_db(F.col("disposition"), cls))
            .withColumn("route_collection", route_collection(F.col("disposition"), sysn)))


def route_unvalidated(trades: DataFrame) -> DataFrame:
    """Route without rule checks: ``routed`` or ``unroutable`` (to quarantine)."""
    cls = normalize_name("assetClass")
    sysn = normalize_name("tradeCaptureSystem")
    bad = unroutable(cls, sysn)
    return (trades.withColumn("disposition",
                              F.when(bad, F.lit("unroutable")).otherwise(F.lit("routed")))
            .withColumn("route_db", F.when(bad, F.lit(QUARANTINE_DB)).otherwise(cls))
            .withColumn("route_collection", F.when(bad, F.lit("unroutable")).otherwise(sysn)))
