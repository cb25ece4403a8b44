"""Publish trades as JSON messages keyed by symbol, to a bus or an outbound folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.codec import TRADE_FIELDS, encode_trade


def to_messages(df: DataFrame, carry=()) -> DataFrame:
    """``partition_key`` (the symbol) and ``body`` (clean JSON of the ten fields)."""
    return df.select(*carry, F.col("symbol").alias("partition_key"),
                     encode_trade(*TRADE_FIELDS).alias("body"))


def publish(messages: DataFrame, fmt: str = "parquet", path: str | None = None,
            options: dict[str, str] | None = None) -> None:
    """Write messages to a bus endpoint (``kafka``) or append them to a folder.

    For ``kafka`` the symbol becomes the message key and the body its value, so
    a symbol's messages stay in order on one bus partition.
    """
    if fmt == "kafka":
        out = messages.select(F.col("partition_key").cast("binary").alias("key"),
                              F.col("body").alias("value"))
        out.write.format("kafka").options(**(options or {})).save()
        return
    messages.write.mode("append").format(fmt).options(**(options or {})).save(path)
