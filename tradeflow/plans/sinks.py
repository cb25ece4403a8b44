"""Jobs that write destinations and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.codec import TRADE_FIELDS, TRADE_SCHEMA
from tradeflow.functions.routing import ALERT_ROUTE
from tradeflow.plans.common import disposed, flagged
from tradeflow.plans.routing import route_slice
from tradeflow.session import new_run_dir
from tradeflow.sinks import routed as R
from tradeflow.sinks.docstore import write_accepted
from tradeflow.sinks.paths import read_or_empty
from tradeflow.sinks.publish import publish, to_messages
from tradeflow.sources.tables import read_table

POS = ("partition_id", "sequence_number")


def append_to_route(spark: SparkSession, root: str, database: str = "trades",
                    collection: str = "manual_load") -> DataFrame:
    """One batch (a route slice) appended to one named destination, read back."""
    out = new_run_dir(spark, "append")
    batch = route_slice(spark, root).select(*TRADE_FIELDS)
    R.append_to_route(batch, out, database, collection)
    back = R.read_routed(spark, out, R.routed_schema(TRADE_SCHEMA), database, collection)
    return back.select(*TRADE_FIELDS)


def routed_sink(spark: SparkSession, root: str) -> DataFrame:
    """Routed trades written in one partitioned pass and read back with their routes."""
    out = new_run_dir(spark, "routed")
    rows = disposed(spark, root).where(F.col("disposition") == "routed") \
        .select(*TRADE_FIELDS, *R.ROUTE_COLUMNS)
    R.write_routed(rows, out)
    return R.read_routed(spark, out, R.routed_schema(TRADE_SCHEMA)) \
        .select(*TRADE_FIELDS, *R.ROUTE_COLUMNS)


def alert_sink(spark: SparkSession, root: str) -> DataFrame:
    """Illegal trades written to the alert destination and read back."""
    out = new_run_dir(spark, "alerts")
    R.write_alerts(flagged(spark, root).select(*TRADE_FIELDS, "is_illegal"), out)
    schema = R.routed_schema(T.StructType(list(TRADE_SCHEMA.fields)
                                          + [T.StructField("is_illegal", T.BooleanType())]))
    return R.read_routed(spark, out, schema, *ALERT_ROUTE).select(*TRADE_FIELDS, "is_illegal")


def _read_messages(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_or_empty(spark, path, schema)


def republish_valid_trades(spark: SparkSession, root: str) -> DataFrame:
    """Routed trades published as clean JSON messages keyed by symbol, read back."""
    out = new_run_dir(spark, "republish")
    routed = disposed(spark, root).where(F.col("disposition") == "routed")
    publish(to_messages(routed, carry=(*POS, *R.ROUTE_COLUMNS)), "parquet", out)
    return _read_messages(spark, out, "partition_id int, sequence_number bigint, "
                          "route_db string, route_collection string, partition_key string, "
                          "body binary").select(*POS, "partition_key", *R.ROUTE_COLUMNS, "body")


def publish_desk_trades(spark: SparkSession, root: str) -> DataFrame:
    """Desk exports published as JSON messages keyed by symbol, read back.

    ``tradeId`` and ``captured_at`` travel next to each message so a consumer
    can match it to its export row.
    """
    out = new_run_dir(spark, "desk-publish")
    desk = read_table(spark, root, "desk_trades")
    publish(to_messages(desk, carry=("tradeId", "captured_at")), "parquet", out)
    return _read_messages(spark, out, "tradeId string, captured_at timestamp, "
                                      "partition_key string, body binary")


def tolerant_sink(spark: SparkSession, root: str) -> DataFrame:
    """Every routed document offered to a store by route; rejects returned with errors."""
    rows = disposed(spark, root).select(*POS, *TRADE_FIELDS, "is_illegal", *R.ROUTE_COLUMNS)
    status = write_accepted(rows, new_run_dir(spark, "docstore"), batch_id=0)
    return status.select(*POS, "tradeId", *R.ROUTE_COLUMNS, "status", "error")
