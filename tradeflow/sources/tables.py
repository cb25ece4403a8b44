"""Batch readers for the service's tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Each table lives in ``<root>/<name>.parquet``.
TABLE_FILES = ("bus_messages", "desk_trades", "asset_rules", "consumer_commits",
               "route_store", "alert_reviews")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
