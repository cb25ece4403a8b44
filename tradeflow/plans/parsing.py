"""Jobs that decode, parse and re-encode bus bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradeflow.functions.codec import CORRUPT_COLUMN, TRADE_FIELDS, encode_trade
from tradeflow.operators import parse as P
from tradeflow.plans.common import trades
from tradeflow.sources.bus import read_bus


def decode_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Bus payloads as UTF-8 text."""
    return P.decode_bodies(read_bus(spark, root, for_parsing=False))


def parse_trades(spark: SparkSession, root: str) -> DataFrame:
    """Typed trades with a 32-bit price, one per bus row."""
    return trades(spark, root)


def parse_trades_double(spark: SparkSession, root: str) -> DataFrame:
    """Typed trades with a 64-bit price."""
    return trades(spark, root, price_type=T.DoubleType())


def drop_null_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Double-price trades of every event that carries a payload."""
    return P.drop_null_payloads(read_bus(spark, root))


def parse_with_corrupt_record(spark: SparkSession, root: str) -> DataFrame:
    """Typed trades plus the raw text of bodies that did not parse cleanly."""
    out = P.parse_trades(read_bus(spark, root), keep_corrupt=True)
    return out.withColumnRenamed(CORRUPT_COLUMN, "corrupt_text")


def encode_trades(spark: SparkSession, root: str) -> DataFrame:
    """Parsed trades re-encoded as clean JSON bodies of the ten fields."""
    return trades(spark, root).select("partition_id", "sequence_number",
                                      encode_trade(*TRADE_FIELDS).alias("body"))


# Oracle SQL (DuckDB dialect) over a view named ``bus_messages``.
DECODE_BODIES_SQL = """
SELECT partition_id, sequence_number, decode(body) AS body_text FROM bus_messages
"""
