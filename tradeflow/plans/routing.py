"""Jobs that judge trades and decide where each one goes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.codec import TRADE_FIELDS
from tradeflow.functions.routing import (DISPOSITIONS, QUARANTINE_DB, RESERVED_DATABASES, default_collection,
                                         default_database, normalize_name)
from tradeflow.functions.times import utc_date
from tradeflow.operators.parse import all_fields_null, drop_null_payloads as _drop_null
from tradeflow.operators.parse import parse_trades
from tradeflow.operators.route import assign_disposition as _assign
from tradeflow.operators.validate import flag_illegal as _flag
from tradeflow.plans.common import disposed, flagged, trades
from tradeflow.session import new_run_dir
from tradeflow.sinks.maintenance import record_progress, reroute_quarantined, revalidate_documents, salvage_quarantined
from tradeflow.sinks.routed import read_routed, routed_schema, write_routed
from tradeflow.sinks.versions import commit_rows
from tradeflow.sources.bus import read_bus
from tradeflow.sources.tables import read_table
from tradeflow.streaming.router import disposition_schema

QUARANTINED = ("undetermined", "unroutable")

POS = ("partition_id", "sequence_number")


def flag_illegal(spark: SparkSession, root: str) -> DataFrame:
    """Parsed trades with the three-valued ``is_illegal``."""
    return flagged(spark, root)


def assign_disposition(spark: SparkSession, root: str) -> DataFrame:
    """Every flagged trade with its disposition and destination."""
    return disposed(spark, root)


def route_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per disposition and destination over the whole bus."""
    return (disposed(spark, root).groupBy("disposition", "route_db", "route_collection")
            .agg(F.count(F.lit(1)).alias("rows")))


def split_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Counts of illegal, valid and unjudged ('neither') trades, zeros included."""
    counts = flagged(spark, root).agg(
        F.count(F.when(F.col("is_illegal"), 1)).alias("illegal"),
        F.count(F.when(~F.col("is_illegal"), 1)).alias("valid"),
        F.count(F.when(F.col("is_illegal").isNull(), 1)).alias("neither"))
    return counts.select(F.inline(F.array(
        *[F.struct(F.lit(s).alias("side"), F.col(s).alias("rows"))
          for s in ("illegal", "valid", "neither")])))


def route_slice(spark: SparkSession, root: str, asset_class: str = "equities",
                capture_system: str = "Atlas OMS") -> DataFrame:
    """Valid trades of one raw class and one raw capture system, as sent."""
    f = flagged(spark, root)
    return (f.where((F.col("is_illegal") == F.lit(False))
                    & (F.col("assetClass") == F.lit(asset_class))
                    & (F.col("tradeCaptureSystem") == F.lit(capture_system)))
            .select(*POS, *TRADE_FIELDS))


def distinct_classes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw asset classes among valid trades, with their counts."""
    return (flagged(spark, root).where(F.col("is_illegal") == F.lit(False))
            .groupBy("assetClass").agg(F.count(F.lit(1)).alias("rows")))


def distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw (class, system) pairs among valid trades and their normalised names."""
    return (flagged(spark, root).where(F.col("is_illegal") == F.lit(False))
            .groupBy("assetClass", "tradeCaptureSystem").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("route_db", normalize_name("assetClass"))
            .withColumn("route_collection", normalize_name("tradeCaptureSystem")))


def disposition_counts(df: DataFrame) -> DataFrame:
    """Rows per disposition with all four present (zeros included)."""
    counts = df.agg(*[F.count(F.when(F.col("disposition") == d, 1)).alias(d)
                      for d in DISPOSITIONS])
    return counts.select(F.inline(F.array(
        *[F.struct(F.lit(d).alias("disposition"), F.col(d).alias("rows"))
          for d in DISPOSITIONS])))





def normalize_route_names(spark: SparkSession, root: str) -> DataFrame:
    """The destination name each raw class and capture-system value produces."""
    t = trades(spark, root)
    pairs = t.select(F.explode(F.array(
        F.struct(F.lit("class").alias("key_kind"), F.col("assetClass").alias("raw")),
        F.struct(F.lit("system").alias("key_kind"), F.col("tradeCaptureSystem").alias("raw"))))
        .alias("_k")).select("_k.*")
    return pairs.distinct().withColumn("normalized", normalize_name("raw"))


def default_routes(spark: SparkSession, root: str) -> DataFrame:
    """Raw destinations with defaults for missing keys, as best-effort routing uses."""
    t = _drop_null(read_bus(spark, root))
    return (t.groupBy("assetClass", "tradeCaptureSystem").agg(F.count(F.lit(1)).alias("rows"))
            .select("assetClass", "tradeCaptureSystem",
                    default_database("assetClass").alias("database"),
                    default_collection("tradeCaptureSystem").alias("collection"), "rows"))


def route_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Destinations reached from two or more differently spelled raw key pairs."""
    routed = disposed(spark, root).where(F.col("disposition") == "routed")
    return (routed.groupBy("route_db", "route_collection").agg(
        F.count_distinct(F.struct("assetClass", "tradeCaptureSystem")).alias("raw_pairs"),
        F.count(F.lit(1)).alias("rows")).where(F.col("raw_pairs") >= 2))


def reserved_route_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Valid trades whose own class names a reserved database."""
    valid = flagged(spark, root).where(
        (F.col("is_illegal") == F.lit(False))
        & normalize_name("assetClass").isin(*RESERVED_DATABASES))
    return (valid.groupBy("assetClass", "tradeCaptureSystem").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("would_be_db", normalize_name("assetClass"))
            .withColumn("would_be_collection", normalize_name("tradeCaptureSystem")))


def quarantined_events(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined bus rows with their raw text, reason and capture system."""
    d = disposed(spark, root, keep=("partition_id", "sequence_number", "enqueued_time"),
                 extra=("body_text", "blank_body"))
    q = d.where(F.col("disposition").isin(*QUARANTINED))
    reason = (F.when(F.col("blank_body"), F.lit("empty_body"))
              .when(all_fields_null(), F.lit("no_fields")).otherwise(F.col("disposition")))
    return q.select("partition_id", "sequence_number", "enqueued_time", "disposition",
                    reason.alias("reason"), F.col("body_text").alias("raw_body"),
                    "tradeCaptureSystem")


def quarantine_with_raw_text(spark: SparkSession, root: str) -> DataFrame:
    """Every quarantined bus event with its raw body text and a reason.

    The rows are written to the quarantine destinations (one per disposition)
    and returned as read back, so bad messages can be inspected and replayed.
    """
    rows = quarantined_events(spark, root).drop("tradeCaptureSystem")
    out = new_run_dir(spark, "quarantine-raw")
    write_routed(rows.withColumn("route_db", F.lit("quarantine"))
                 .withColumn("route_collection", F.col("disposition")), out)
    back = read_routed(spark, out, routed_schema(rows.schema), database="quarantine")
    return back.select(*rows.columns)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined events by reason and raw capture system."""
    return quarantined_events(spark, root).groupBy("reason", "tradeCaptureSystem").agg(
        F.count(F.lit(1)).alias("rows"), F.min("enqueued_time").alias("first_seen"),
        F.max("enqueued_time").alias("last_seen"))


def reroute_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined events re-judged with class normalisation switched on.

    The bus is first routed into a store the usual way. Quarantined rows that now get a verdict
    and a route then move to their new destinations. Returns every quarantined row's
    old and new disposition and new route.
    """
    store = new_run_dir(spark, "reroute")
    commit_rows(disposed(spark, root), store)
    report = reroute_quarantined(spark, store, disposition_schema())
    return report.select(*POS, "tradeId", "old_disposition", "new_disposition", "route_db",
                         "route_collection")


def salvage_quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined events read again with repairs for how they were encoded, then judged and routed."""
    store = new_run_dir(spark, "salvage")
    rows = disposed(spark, root, keep=(*POS, "body"))
    commit_rows(rows.withColumn("body", F.when(F.col("route_db") == QUARANTINE_DB, F.col("body"))), store)
    report = salvage_quarantined(spark, store, rows.schema)
    return report.select(*POS, *TRADE_FIELDS, "repaired", "is_illegal", "disposition", "route_db", "route_collection")


def revalidate_store_with_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document judged again by the rule table, and moved where its destination changes."""
    documents, store = read_table(spark, root, "route_store"), new_run_dir(spark, "revalidate")
    commit_rows(documents, store)
    return revalidate_documents(spark, store, documents.schema, read_table(spark, root, "asset_rules")).select(
        "doc_id", "tradeId", "old_is_illegal", "is_illegal", "disposition", "old_route_db", "old_route_collection",
        "route_db", "route_collection", "moved")


def publisher_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per producer: rows, empty bodies, field-less bodies, quarantined and alerted rows."""
    d = disposed(spark, root, keep=("publisher",), extra=("blank_body",))
    return d.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("blank_body"), 1)).alias("empty_body"),
        F.count(F.when(~F.col("blank_body") & all_fields_null(), 1)).alias("no_fields"),
        F.count(F.when(F.col("disposition").isin(*QUARANTINED), 1)).alias("quarantined"),
        F.count(F.when(F.col("disposition") == "alert", 1)).alias("alerts"),
    ).withColumn("quarantined_share", (F.col("quarantined") / F.col("rows")).cast("double"))


def daily_alert_rate_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Daily alert and quarantine rates per raw asset class."""
    d = disposed(spark, root, keep=("enqueued_time",))
    return d.groupBy(utc_date(F.col("enqueued_time")).alias("day"), "assetClass").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("disposition") == "alert", 1)).alias("alerts"),
        F.count(F.when(F.col("disposition").isin(*QUARANTINED), 1)).alias("quarantined"),
        F.count(F.when(F.col("disposition") == "routed", 1)).alias("routed"),
    ).withColumn("alert_rate", (F.col("alerts") / F.col("rows")).cast("double"))


def route_desk_exports(desk: DataFrame) -> DataFrame:
    """Typed desk exports flagged and routed like bus trades (no JSON step)."""
    return _assign(_flag(desk))


def validate_route_desk_exports(spark: SparkSession, root: str) -> DataFrame:
    """Desk trade exports flagged, routed and written by route; read back."""
    cols = ["tradeId", "captured_at", "assetClass", "tradeCaptureSystem", "is_illegal",
            "disposition", "route_db", "route_collection"]
    rows = route_desk_exports(read_table(spark, root, "desk_trades"))
    out = new_run_dir(spark, "desk-routes")
    write_routed(rows, out)
    return read_routed(spark, out, routed_schema(rows.schema)).select(*cols)


def resume_points(commits: DataFrame, group: str) -> DataFrame:
    """Per partition, the largest committed sequence number of a consumer group."""
    return (commits.where(F.col("consumer_group") == F.lit(group)).groupBy("partition_id")
            .agg(F.max("end_sequence_number").alias("_resume")))


#: Bus partitions up to which their resume points are broadcast.
MAX_BROADCAST_PARTITIONS = 100_000


def uncommitted(bus: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Bus rows after their partition's resume point (all rows of uncommitted partitions).

    The filter runs on raw events, before any parsing, so a restart pays only
    for what it has not processed.
    """
    points = resume_points(commits, group)
    # One row a bus partition; without a broadcast the join would shuffle all bodies by partition.
    if points.count() <= MAX_BROADCAST_PARTITIONS:
        points = F.broadcast(points)
    return (bus.join(points, "partition_id", "left")
            .where(F.col("_resume").isNull() | (F.col("sequence_number") > F.col("_resume")))
            .drop("_resume"))


def resume_validated_router(bus: DataFrame, commits: DataFrame, group: str, output_path: str,
                            commits_path: str) -> None:
    """Restart the validating router from committed progress.

    Processes only events after each partition's resume point, writes them by
    route, then records the new progress (one commit per partition) so that a
    later restart starts after them. Events that the output already has are skipped, so a restart
    repeated after a crash before its commit adds nothing.
    """
    spark = bus.sparkSession
    todo = uncommitted(bus, commits, group)
    written = read_routed(spark, output_path, disposition_schema()).select(*POS)
    if written.isEmpty():
        fresh = todo
    else:
        fresh = todo.join(written.distinct(), list(POS), "left_anti")
    write_routed(_assign(_flag(parse_trades(fresh))), output_path)
    record_progress(read_routed(spark, output_path, disposition_schema()).select(*POS), commits_path, group, commits)


def resume_after_stop(spark: SparkSession, root: str,
                      group: str = "validated-router") -> DataFrame:
    """Rows a restarted validating router processes, with their verdicts and routes."""
    base = new_run_dir(spark, "resume")
    resume_validated_router(read_bus(spark, root), read_table(spark, root, "consumer_commits"),
                            group, f"{base}/out", f"{base}/commits")
    return read_routed(spark, f"{base}/out", disposition_schema()).select(
        *POS, "tradeId", "is_illegal", "disposition", "route_db", "route_collection")


# Oracle SQL (DuckDB dialect) for the desk-export job, over a view named
# ``desk_trades``: the built-in catalog as literal rules, verdicts and routes.
VALIDATE_ROUTE_DESK_EXPORTS_SQL = """
WITH rules AS (
  SELECT * FROM (VALUES
    ('equities', 1.0, 1, ['XYZ_CORP', 'ILLEGAL_EQUITY'], ['NYSE', 'NASDAQ', 'LSE']),
    ('fixed_income', 10.0, 1000, ['ABC_BOND', 'ILLEGAL_BOND'], ['TREASURY_MARKET', 'CORP_BONDS']),
    ('commodities', 0.1, 10, ['ILLEGAL_OIL', 'ILLEGAL_GOLD'], ['COMEX', 'NYMEX', 'ICE']),
    ('real_estate', 1000.0, 1, ['ILLEGAL_PROPERTY', 'FAKE_LAND'], ['ZILLOW', 'REDFIN', 'REALTY_MLS'])
  ) AS r(cls, min_price, min_quantity, restricted, allowed)),
checked AS (
  SELECT d.*, r.cls IS NOT NULL AS has_rules,
         CASE WHEN isnan(CAST(d.price AS DOUBLE)) THEN false
              ELSE CAST(d.price AS DOUBLE) < r.min_price END AS low_price,
         d.quantity < r.min_quantity AS low_quantity,
         CASE WHEN d.symbol IS NULL THEN NULL ELSE list_contains(r.restricted, d.symbol) END
           AS restricted_symbol,
         CASE WHEN d.exchange IS NULL THEN NULL ELSE NOT list_contains(r.allowed, d.exchange) END
           AS bad_exchange,
         lower(replace(d.assetClass, ' ', '_')) AS cls_name,
         lower(replace(d.tradeCaptureSystem, ' ', '_')) AS sys_name
  FROM desk_trades d LEFT JOIN rules r ON d.assetClass = r.cls),
verdict AS (
  SELECT *, CASE WHEN NOT has_rules THEN false
                 ELSE (low_price OR low_quantity OR restricted_symbol OR bad_exchange) END
              AS is_illegal
  FROM checked),
disposed AS (
  SELECT *, CASE WHEN is_illegal THEN 'alert' WHEN is_illegal IS NULL THEN 'undetermined'
                 WHEN coalesce(cls_name, '') IN ('', 'alerts', 'quarantine')
                   OR coalesce(sys_name, '') = '' THEN 'unroutable'
                 ELSE 'routed' END AS disposition
  FROM verdict)
SELECT tradeId, captured_at, assetClass, tradeCaptureSystem, is_illegal, disposition,
       CASE disposition WHEN 'routed' THEN cls_name WHEN 'alert' THEN 'alerts'
            ELSE 'quarantine' END AS route_db,
       CASE disposition WHEN 'routed' THEN sys_name WHEN 'alert' THEN 'illegal_trades'
            ELSE disposition END AS route_collection
FROM disposed
"""
