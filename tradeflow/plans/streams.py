"""Streaming jobs run as bounded drains over the landed bus, read back as tables.

Each job starts its stream with a fresh checkpoint under the cluster's
checkpoint folder, processes everything present at start
(``trigger(availableNow=True)``), stops, and returns what it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.codec import TRADE_FIELDS, TRADE_SCHEMA, TRADE_SCHEMA_DOUBLE
from tradeflow.functions.routing import default_collection, default_database
from tradeflow.operators.parse import drop_null_payloads, parse_trades
from tradeflow.operators.validate import flag_illegal
from tradeflow.plans.routing import disposition_counts
from tradeflow.session import new_run_dir
from tradeflow.sinks.paths import read_or_empty
from tradeflow.sinks.routed import ROUTE_COLUMNS, read_routed, routed_schema
from tradeflow.sinks.stores import Store, feed_stores, read_store
from tradeflow.sources.tables import read_table
from tradeflow.streaming import exact_windows as W
from tradeflow.streaming import monitors as M
from tradeflow.streaming import router as S
from tradeflow.streaming.batches import replay_safe_router, tolerant_store_hook
from tradeflow.streaming.review_deadlines import alerts_and_reviews, review_status

POS = ("partition_id", "sequence_number")


def bus_files(root: str) -> dict[str, str]:
    """Source options for the landed bus table under ``root``, one file or a folder of part files.

    A stream takes a single file only through a pattern; this one matches nothing else.
    """
    return {"path": f"{root.rstrip('/')}/bus_messages.parque[t]"}


def _parallelism(spark: SparkSession) -> int:
    return 2 * spark.sparkContext.defaultParallelism


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = new_run_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def stream_source(spark: SparkSession, root: str, max_per_trigger: int | None = 1) -> DataFrame:
    """Bus events streamed from the earliest position, rate limited, read back."""
    out, ckpt = _dirs(spark, "source")
    S.run_to_end(S.start_raw_copy(spark, "parquet", bus_files(root), out, ckpt,
                                  max_per_trigger))
    schema = "partition_id int, sequence_number bigint, enqueued_time timestamp, body binary"
    return read_or_empty(spark, out, schema)


def run_validated(spark: SparkSession, root: str, catalog=None) -> tuple[str, str]:
    """Drain the bus through the flagship router; return (output, checkpoint)."""
    out, ckpt = _dirs(spark, "validated")
    S.run_to_end(S.start_validated_router(spark, "parquet", bus_files(root), out, ckpt, catalog,
                                          parallelism=_parallelism(spark)))
    return out, ckpt


def validate_alert_route_stream(spark: SparkSession, root: str) -> DataFrame:
    """Flagship stream: every destination it wrote, read back."""
    out, _ = run_validated(spark, root)
    return read_routed(spark, out, S.disposition_schema())


def drain_and_stop(spark: SparkSession, root: str) -> DataFrame:
    """Rows written per disposition by one bounded run of the flagship."""
    out, _ = run_validated(spark, root)
    return disposition_counts(read_routed(spark, out, S.disposition_schema()))


def route_unvalidated_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream routed by normalised names without rules, read back."""
    out, ckpt = _dirs(spark, "unvalidated")
    S.run_to_end(S.start_unvalidated_router(spark, "parquet", bus_files(root), out, ckpt,
                                            parallelism=_parallelism(spark)))
    schema = T.StructType([T.StructField("partition_id", T.IntegerType()),
                           T.StructField("sequence_number", T.LongType()),
                           *TRADE_SCHEMA.fields, T.StructField("disposition", T.StringType())])
    return read_routed(spark, out, routed_schema(schema)).select(
        *POS, *TRADE_FIELDS, "disposition", *ROUTE_COLUMNS)


def land_single_collection_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed event appended to Trades/Collection1, read back."""
    out, ckpt = _dirs(spark, "single")
    S.run_to_end(S.start_single_destination(spark, "parquet", bus_files(root), out, ckpt))
    return read_routed(spark, out, routed_schema(TRADE_SCHEMA), "Trades", "Collection1") \
        .select(*TRADE_FIELDS)


def retry_safe_batch_writes(spark: SparkSession, root: str) -> DataFrame:
    """Flagship logic in a per-batch hook that writes every batch twice; read back."""
    out, ckpt = _dirs(spark, "replay-safe")
    bus = S.open_bus_stream(spark, "parquet", bus_files(root),
                             parallelism=_parallelism(spark))
    hook = replay_safe_router(out, transform=S.validated_rows, repeats=2)
    q = (bus.writeStream.foreachBatch(hook).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start())
    S.run_to_end(q)
    schema = routed_schema(S.disposition_schema(), extra_partitions=("batch_id",))
    return read_routed(spark, out, schema).select(
        *POS, "tradeId", "is_illegal", "disposition", *ROUTE_COLUMNS, "batch_id")


def _raw_routes(batch: DataFrame) -> DataFrame:
    rows = drop_null_payloads(batch)
    return rows.withColumn("database", default_database()) \
        .withColumn("collection", default_collection())


def best_effort_raw_routing(spark: SparkSession, root: str) -> DataFrame:
    """Double-price events stored at their raw routes; rejects returned with errors."""
    base = new_run_dir(spark, "best-effort")
    store_root, status_path, ckpt = f"{base}/store", f"{base}/status", f"{base}/checkpoint"
    bus = S.open_bus_stream(spark, "parquet", bus_files(root),
                             parallelism=_parallelism(spark))
    hook = tolerant_store_hook(store_root, status_path, transform=_raw_routes, db_col="database", coll_col="collection")
    q = (bus.writeStream.foreachBatch(hook).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start())
    S.run_to_end(q)
    schema = T.StructType([T.StructField("partition_id", T.IntegerType()),
                           T.StructField("sequence_number", T.LongType()),
                           *TRADE_SCHEMA_DOUBLE.fields,
                           T.StructField("database", T.StringType()),
                           T.StructField("collection", T.StringType()),
                           T.StructField("status", T.StringType()),
                           T.StructField("error", T.StringType()),
                           T.StructField("batch_id", T.LongType())])
    return read_or_empty(spark, status_path, schema).drop("batch_id")


def _updates(spark: SparkSession, base: str, stream: DataFrame) -> DataFrame:
    """What an update stream wrote; no rows if the bus had none."""
    schema = T.StructType([*stream.schema.fields, T.StructField("batch_id", T.LongType())])
    return read_or_empty(spark, f"{base}/updates", schema)


def route_counts_per_minute_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running counts per minute of bus time, disposition and route (current values)."""
    base = new_run_dir(spark, "route-counts")
    bus = S.open_bus_stream(spark, "parquet", bus_files(root),
                             parallelism=_parallelism(spark))
    rows = S.validated_rows(bus, keep=(*POS, "enqueued_time"))
    counts = M.route_counts_per_minute(rows)
    S.run_to_end(M.start_update_stream(counts, f"{base}/updates", f"{base}/checkpoint"))
    keys = ["window_start", "disposition", "route_db", "route_collection"]
    cur = M.current_values(_updates(spark, base, counts), keys)
    return cur.withColumn("window_end", F.timestamp_micros(
        F.unix_micros("window_start") + F.lit(60_000_000))).select(
        "window_start", "window_end", "disposition", "route_db", "route_collection", "rows")


def _first_deliveries(spark: SparkSession, root: str, label: str) -> DataFrame:
    base = new_run_dir(spark, label)
    bus = S.open_bus_stream(spark, "parquet", bus_files(root),
                             parallelism=_parallelism(spark))
    rows = S.validated_rows(bus, keep=(*POS, "enqueued_time"))
    first = M.first_deliveries(rows)
    S.run_to_end(M.start_update_stream(first, f"{base}/updates", f"{base}/checkpoint"))
    return M.deduplicated_rows(_updates(spark, base, first))


def dedup_stream_by_trade_id(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of each trade id, from checkpointed streaming state."""
    first = _first_deliveries(spark, root, "dedup")
    return first.select(*POS, "enqueued_time", *TRADE_FIELDS)


def feed_several_stores_stream(spark: SparkSession, root: str, source_format: str = "parquet",
                               source_options: dict[str, str] | None = None, source_columns: dict[str, str] | None = None,
                               stores: list[Store] | None = None) -> DataFrame:
    """The validated stream written to several stores on files, each read back.

    By default the landed bus feeds a store in a columnar format and one in a text format.
    """
    base = new_run_dir(spark, "stores")
    stores = stores or [Store("main", "parquet", {"path": f"{base}/main"}), Store("second", "json", {"path": f"{base}/second"})]
    bus = S.open_bus_stream(spark, source_format, source_options or bus_files(root), parallelism=_parallelism(spark),
                            source_columns=source_columns)
    S.run_to_end(bus.writeStream.foreachBatch(feed_stores(stores, S.validated_rows))
                 .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    schema = S.disposition_schema()
    documents = [read_store(spark, store, schema).select(F.lit(store.name).alias("store"), "*") for store in stores]
    return reduce(DataFrame.union, documents)


def stream_window_state_exact(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per trader and average prices per symbol as window totals that follow late first deliveries."""
    base = new_run_dir(spark, "exact-windows")
    bus = S.open_bus_stream(spark, "parquet", bus_files(root), parallelism=_parallelism(spark))
    rows = S.validated_rows(bus, keep=(*POS, "enqueued_time"))
    S.run_to_end(W.start_window_changes(rows, f"{base}/changes", f"{base}/changes-checkpoint"))
    S.run_to_end(W.start_window_totals(spark, f"{base}/changes", f"{base}/totals", f"{base}/totals-checkpoint"))
    return W.window_totals(read_or_empty(spark, f"{base}/totals", f"{W.CHANGE_SCHEMA}, batch_id bigint"))


def alerts_per_trader_window_stream(spark: SparkSession, root: str,
                                    threshold: int = 3) -> DataFrame:
    """Traders with bursts of alerted first deliveries in sliding ten-minute windows."""
    totals = stream_window_state_exact(spark, root)
    return totals.where((F.col("measure") == "trader_alerts") & (F.col("trades") >= threshold)).select(
        F.col("window_key").alias("traderId"), "window_start", "window_end", F.col("trades").alias("alerts"))


def symbol_vwap_minute_stream(spark: SparkSession, root: str) -> DataFrame:
    """VWAP and volume per symbol and minute over routed first deliveries."""
    return stream_window_state_exact(spark, root).where("measure = 'symbol_vwap'").select(
        F.col("window_key").alias("symbol"), F.col("window_start").alias("minute"), "trades", "volume", "vwap")


def alert_review_deadline_stream(spark: SparkSession, root: str, deadline_hours: float = 24) -> DataFrame:
    """Alerted trades with their first finished review: in time, late or still open."""
    base = new_run_dir(spark, "review-deadline")
    bus = S.open_bus_stream(spark, "parquet", bus_files(root), parallelism=_parallelism(spark))
    flagged = flag_illegal(parse_trades(bus, keep=(*POS, "enqueued_time")))
    reviews = (spark.readStream.schema(read_table(spark, root, "alert_reviews").schema)
               .parquet(f"{root.rstrip('/')}/alert_reviews.parque[t]"))
    latest = alerts_and_reviews(flagged, reviews)
    S.run_to_end(M.start_update_stream(latest, f"{base}/updates", f"{base}/checkpoint"))
    return review_status(M.current_values(_updates(spark, base, latest), ["tradeId"]), deadline_hours)


# Oracle SQL (DuckDB dialect): a drained stream holds exactly the landed rows.
STREAM_SOURCE_SQL = """
SELECT partition_id, sequence_number, enqueued_time, body FROM bus_messages
"""
