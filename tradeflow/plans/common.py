"""Shared plan fragments: the parsed, flagged and routed views of the bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradeflow.operators.parse import POSITION, parse_trades
from tradeflow.operators.route import assign_disposition
from tradeflow.operators.validate import flag_illegal
from tradeflow.sources.bus import read_bus

BUS_META = ("partition_id", "sequence_number", "enqueued_time")


def trades(spark: SparkSession, root: str, keep=POSITION, price_type=T.FloatType(),
           extra=()) -> DataFrame:
    """Parsed bus trades with the chosen bus columns carried."""
    return parse_trades(read_bus(spark, root), keep=keep, price_type=price_type, extra=extra)


def flagged(spark: SparkSession, root: str, keep=POSITION, extra=()) -> DataFrame:
    """Parsed trades with the built-in ``is_illegal`` flag."""
    return flag_illegal(trades(spark, root, keep, extra=extra))


def disposed(spark: SparkSession, root: str, keep=POSITION, extra=()) -> DataFrame:
    """Flagged trades with disposition and route."""
    return assign_disposition(flagged(spark, root, keep, extra=extra))
