"""Data-quality profiles of the bus, its consumers and the routed store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.codec import TRADE_FIELDS, body_text, is_blank_body, parse_options
from tradeflow.functions.times import iso_instant, trade_time_forms, utc_trunc
from tradeflow.operators.gaps import sequence_gaps
from tradeflow.operators.parse import parse_trades as _parse
from tradeflow.operators.versions import latest_version
from tradeflow.plans.common import BUS_META, trades
from tradeflow.sources.bus import read_bus
from tradeflow.sources.tables import read_table

POS = ("partition_id", "sequence_number")
_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in TRADE_FIELDS])


def field_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of bus rows whose parsed field is null, for each of the ten fields."""
    t = trades(spark, root)
    totals = t.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count(F.when(F.col(f).isNull(), 1)).alias(f) for f in TRADE_FIELDS])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col("_rows").alias("rows"),
                 F.col(f).alias("null_rows"),
                 (F.col(f) / F.col("_rows")).cast("double").alias("null_share"))
        for f in TRADE_FIELDS])))


def field_type_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per field, rows whose value was present and non-null but lost to its type.

    Presence is read by a second parse that takes every field as text; a
    malformed body is null in both parses, so it never counts.
    """
    t = trades(spark, root, extra=("body_text",))
    present = F.from_json(F.col("body_text"), _TEXT_SCHEMA, parse_options())
    t = t.withColumn("_present", present)
    totals = t.agg(*[F.count(F.when(F.col("_present")[f].isNotNull() & F.col(f).isNull(), 1))
                     .alias(f) for f in TRADE_FIELDS])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("bad_rows")) for f in TRADE_FIELDS])))


def unknown_json_keys(spark: SparkSession, root: str) -> DataFrame:
    """Top-level body keys the trade schema ignores, with how many rows carry them."""
    keys = read_bus(spark, root).select(
        F.explode(F.array_distinct(F.json_object_keys(body_text("body")))).alias("json_key"))
    unknown = keys.where(~F.col("json_key").isin(*TRADE_FIELDS))
    lowered = {f.lower(): f for f in TRADE_FIELDS}
    case_match = None
    for low, name in lowered.items():
        cond = F.lower(F.col("json_key")) == F.lit(low)
        case_match = F.when(cond, F.lit(name)) if case_match is None else case_match.when(
            cond, F.lit(name))
    return unknown.groupBy("json_key").agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("case_match", case_match)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Identical payloads sent at two or more bus positions.

    Bodies are parsed where they are read and compared by digest, so none is shuffled. A position that
    landed several times is counted once by the first of two groupings, which also splits a payload sent very often.
    """
    bus = read_bus(spark, root).where(~is_blank_body("body")).withColumn("_digest", F.unhex(F.sha2("body", 256)))
    parsed = _parse(bus, keep=("_digest", *BUS_META))
    positions = parsed.groupBy("_digest", *POS).agg(
        F.count(F.lit(1)).alias("_rows"), F.any_value("tradeId").alias("tradeId"),
        F.min("enqueued_time").alias("_from"), F.max("enqueued_time").alias("_to"))
    groups = positions.groupBy("_digest").agg(
        F.min(F.struct("_from", *POS)).alias("_first"), F.any_value("tradeId").alias("tradeId"),
        F.count(F.when(F.col("partition_id").isNotNull() & F.col("sequence_number").isNotNull(), 1)).alias("positions"),
        F.sum("_rows").alias("landed_rows"), F.min("_from").alias("first_enqueued"), F.max("_to").alias("last_enqueued"))
    return groups.where(F.col("positions") >= 2).select(
        F.col("_first.partition_id").alias("first_partition_id"), F.col("_first.sequence_number").alias("first_sequence_number"),
        "tradeId", "positions", "landed_rows", "first_enqueued", "last_enqueued")


def landed_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Bus positions landed more than once."""
    return (read_bus(spark, root, for_parsing=False).groupBy(*POS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def conflicting_trade_versions(spark: SparkSession, root: str) -> DataFrame:
    """Trade ids that arrive with different contents."""
    t = trades(spark, root, keep=BUS_META).where(F.col("tradeId").isNotNull())
    return (t.groupBy("tradeId").agg(
        F.count_distinct(F.struct(*TRADE_FIELDS)).alias("versions"),
        F.count_distinct("partition_id", "sequence_number").alias("positions"),
        F.min("enqueued_time").alias("first_enqueued"),
        F.max("enqueued_time").alias("last_enqueued")).where(F.col("versions") >= 2))


def latest_trade_version(spark: SparkSession, root: str) -> DataFrame:
    """One current version per trade id: the last one the bus accepted."""
    out = latest_version(trades(spark, root, keep=BUS_META))
    return out.select("tradeId", *BUS_META, *[f for f in TRADE_FIELDS if f != "tradeId"])


def late_messages(spark: SparkSession, root: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Trades that reached the bus more than the threshold after they happened."""
    t = trades(spark, root, keep=BUS_META).withColumn("trade_time", iso_instant(F.col("timestamp")))
    delay = (F.unix_micros("enqueued_time") - F.unix_micros("trade_time")) / F.lit(1e6)
    return (t.withColumn("delay_seconds", delay.cast("double"))
            .where(F.col("delay_seconds") > F.lit(float(threshold_seconds)))
            .select(*POS, "tradeId", "trade_time", "enqueued_time", "delay_seconds"))


def unparseable_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Trade timestamps missing or not in the agreed ISO form, by shape."""
    t = trades(spark, root).where(iso_instant(F.col("timestamp")).isNull())
    return (t.select(F.regexp_replace("timestamp", "[0-9]", "9").alias("shape"))
            .groupBy("shape").agg(F.count(F.lit(1)).alias("rows")))


def normalize_trade_times(spark: SparkSession, root: str) -> DataFrame:
    """One instant per trade timestamp and the form it was sent in."""
    t = trades(spark, root)
    form, instant = trade_time_forms(F.col("timestamp"))
    return t.select(*POS, "timestamp", form.alias("time_form"), instant.alias("trade_time"))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Sequence numbers missing within each bus partition's observed range."""
    return sequence_gaps(read_bus(spark, root, for_parsing=False))


def invalid_trade_types(spark: SparkSession, root: str) -> DataFrame:
    """Trade sides other than exactly BUY or SELL, by raw value."""
    t = trades(spark, root).where(~F.coalesce(F.col("tradeType").isin("BUY", "SELL"),
                                              F.lit(False)))
    return t.groupBy("tradeType").agg(F.count(F.lit(1)).alias("rows"))


def hourly_volume_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Bus load per partition and UTC hour: rows, distinct positions and bytes."""
    bus = read_bus(spark, root, for_parsing=False).select(
        "partition_id", "sequence_number",
        utc_trunc(F.col("enqueued_time"), 3600).alias("hour"),
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("_bytes"))
    return bus.groupBy("partition_id", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("sequence_number").alias("positions"),
        F.sum("_bytes").alias("body_bytes"))


def store_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Store documents repeating another document's content (retried writes)."""
    store = read_table(spark, root, "route_store")
    content = ["route_db", "route_collection", *TRADE_FIELDS, "is_illegal"]
    return (store.groupBy(*content).agg(
        F.min(F.struct("stored_at", "doc_id")).alias("_keep"),
        F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
        .select(F.col("_keep.doc_id").alias("keep_doc_id"), "tradeId", "route_db",
                "route_collection", "copies"))


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "consumer_commits")


def partition_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each consumer group's committed progress trails each bus partition."""
    commits = _commits(spark, root)
    groups = commits.select(F.collect_set("consumer_group")).scalar()
    progress = commits.groupBy("consumer_group", "partition_id").agg(
        F.max("end_sequence_number").alias("last_committed"),
        F.max("committed_at").alias("last_commit_at"))
    positions = read_bus(spark, root, for_parsing=False).select(*POS).distinct()
    latest = positions.groupBy("partition_id").agg(F.max("sequence_number").alias("latest_sequence"))
    pairs = latest.select("partition_id", "latest_sequence",
                          F.explode(groups).alias("consumer_group"))
    with_progress = pairs.join(progress, ["consumer_group", "partition_id"], "left")
    pending = (positions.join(with_progress.select("consumer_group", "partition_id",
                                                   "last_committed"), "partition_id")
               .where(F.col("last_committed").isNull()
                      | (F.col("sequence_number") > F.col("last_committed")))
               .groupBy("consumer_group", "partition_id")
               .agg(F.count(F.lit(1)).alias("pending_events")))
    return (with_progress.join(pending, ["consumer_group", "partition_id"], "left")
            .select("consumer_group", "partition_id", "last_committed", "latest_sequence",
                    F.coalesce("pending_events", F.lit(0)).alias("pending_events"),
                    "last_commit_at"))


def commit_log_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Commit-log entries that would make a restart unsafe or ambiguous."""
    keys = ["consumer_group", "partition_id"]
    per_batch = _commits(spark, root).groupBy(*keys, "batch_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("end_sequence_number").alias("_ends"),
        F.max("end_sequence_number").alias("_max_end"))
    order = Window.partitionBy(*keys).orderBy("batch_id")
    ordered = (per_batch.withColumn("_prev_batch", F.lag("batch_id").over(order))
               .withColumn("_prev_end", F.lag("_max_end").over(order)))
    kinds = F.array(
        F.when(F.col("_rows") > 1, F.struct(F.lit("repeated").alias("kind"),
                                            F.col("_rows").cast("long").alias("count"))),
        F.when(F.col("_ends") > 1, F.struct(F.lit("conflict").alias("kind"),
                                            F.col("_ends").cast("long").alias("count"))),
        F.when(F.col("_prev_batch").isNotNull()
               & (F.col("batch_id") - F.col("_prev_batch") > 1),
               F.struct(F.lit("batch_gap").alias("kind"),
                        (F.col("batch_id") - F.col("_prev_batch") - 1).cast("long")
                        .alias("count"))),
        F.when(F.col("_prev_end").isNotNull() & (F.col("_max_end") <= F.col("_prev_end")),
               F.struct(F.lit("not_increasing").alias("kind"), F.lit(1).cast("long")
                        .alias("count"))))
    return (ordered.select(*keys, "batch_id", F.explode(F.filter(kinds, lambda x: x.isNotNull()))
                           .alias("_a"))
            .select(*keys, "batch_id", "_a.kind", "_a.count"))


# Oracle SQL (DuckDB dialect) for jobs that read typed columns only, over
# views named after the tables. Tests compare the jobs with these.

LANDED_DUPLICATES_SQL = """
SELECT partition_id, sequence_number, count(*) AS copies
FROM bus_messages GROUP BY partition_id, sequence_number HAVING count(*) >= 2
"""

OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT partition_id, sequence_number FROM bus_messages),
n AS (SELECT partition_id, sequence_number,
             lead(sequence_number) OVER (PARTITION BY partition_id ORDER BY sequence_number) AS nxt
      FROM p)
SELECT partition_id, sequence_number + 1 AS gap_start, nxt - 1 AS gap_end,
       nxt - sequence_number - 1 AS missing
FROM n WHERE nxt > sequence_number + 1
"""

HOURLY_VOLUME_BY_PARTITION_SQL = """
SELECT partition_id, date_trunc('hour', enqueued_time) AS hour, count(*) AS rows,
       count(DISTINCT sequence_number) AS positions,
       sum(coalesce(octet_length(body), 0)) AS body_bytes
FROM bus_messages GROUP BY 1, 2
"""

STORE_DUPLICATES_SQL = """
SELECT arg_min(doc_id, (stored_at, doc_id)) AS keep_doc_id, tradeId, route_db,
       route_collection, count(*) AS copies
FROM route_store
GROUP BY route_db, route_collection, tradeId, assetClass, tradeCaptureSystem, symbol, price,
         quantity, tradeType, "timestamp", traderId, exchange, is_illegal
HAVING count(*) >= 2
"""

PARTITION_LAG_SQL = """
WITH groups AS (SELECT DISTINCT consumer_group FROM consumer_commits),
parts AS (SELECT partition_id, max(sequence_number) AS latest_sequence
          FROM bus_messages GROUP BY partition_id),
prog AS (SELECT consumer_group, partition_id, max(end_sequence_number) AS last_committed,
                max(committed_at) AS last_commit_at
         FROM consumer_commits GROUP BY 1, 2),
pos AS (SELECT DISTINCT partition_id, sequence_number FROM bus_messages)
SELECT g.consumer_group, p.partition_id, pr.last_committed, p.latest_sequence,
       (SELECT count(*) FROM pos WHERE pos.partition_id = p.partition_id
          AND (pr.last_committed IS NULL OR pos.sequence_number > pr.last_committed))
         AS pending_events,
       pr.last_commit_at
FROM groups g CROSS JOIN parts p
LEFT JOIN prog pr ON pr.consumer_group = g.consumer_group AND pr.partition_id = p.partition_id
"""

COMMIT_LOG_ANOMALIES_SQL = """
WITH b AS (SELECT consumer_group, partition_id, batch_id, count(*) AS n,
                  count(DISTINCT end_sequence_number) AS ends, max(end_sequence_number) AS mx
           FROM consumer_commits GROUP BY 1, 2, 3),
o AS (SELECT *, lag(batch_id) OVER w AS prev_batch, lag(mx) OVER w AS prev_mx
      FROM b WINDOW w AS (PARTITION BY consumer_group, partition_id ORDER BY batch_id))
SELECT consumer_group, partition_id, batch_id, 'repeated' AS kind, n AS count FROM o WHERE n > 1
UNION ALL
SELECT consumer_group, partition_id, batch_id, 'conflict', ends FROM o WHERE ends > 1
UNION ALL
SELECT consumer_group, partition_id, batch_id, 'batch_gap', batch_id - prev_batch - 1
FROM o WHERE prev_batch IS NOT NULL AND batch_id - prev_batch > 1
UNION ALL
SELECT consumer_group, partition_id, batch_id, 'not_increasing', 1
FROM o WHERE prev_mx IS NOT NULL AND mx <= prev_mx
"""


def compact_route_store(spark: SparkSession, root: str) -> DataFrame:
    """The routed store with retried-write copies removed.

    Documents equal in route and content (null equals null, NaN equals NaN)
    collapse to the one stored first (least stored_at, then doc_id); every
    other document is kept as it is. One map-side combined aggregation, no sort.
    """
    store = read_table(spark, root, "route_store")
    content = ["route_db", "route_collection", *TRADE_FIELDS, "is_illegal"]
    rest = [c for c in store.columns if c not in content and c not in ("stored_at", "doc_id")]
    kept = store.groupBy(*content).agg(
        F.min(F.struct("stored_at", "doc_id", *rest)).alias("_k"),
        F.count(F.lit(1)).alias("copies"))
    return kept.select(F.col("_k.doc_id").alias("doc_id"), *content,
                       *[F.col(f"_k.{c}").alias(c) for c in rest],
                       F.col("_k.stored_at").alias("stored_at"), "copies")

COMPACT_ROUTE_STORE_SQL = """
SELECT arg_min(doc_id, (stored_at, doc_id)) AS doc_id, route_db, route_collection, tradeId,
       assetClass, tradeCaptureSystem, symbol, price, quantity, tradeType, "timestamp",
       traderId, exchange, is_illegal, arg_min(batch_id, (stored_at, doc_id)) AS batch_id,
       min(stored_at) AS stored_at, count(*) AS copies
FROM route_store
GROUP BY route_db, route_collection, tradeId, assetClass, tradeCaptureSystem, symbol, price,
         quantity, tradeType, "timestamp", traderId, exchange, is_illegal
"""


def capture_system_latency(spark: SparkSession, root: str,
                           late_seconds: float = 3600.0) -> DataFrame:
    """How long trades take to reach the bus, per raw capture system.

    Over bus rows whose trade timestamp is in the agreed ISO form: rows, the
    median and 99th-percentile delay between the trade and its enqueue time
    (seconds, estimated from mergeable quantile sketches), rows later than
    ``late_seconds``, and rows enqueued before their own trade time (clock skew).
    """
    t = trades(spark, root, keep=BUS_META).withColumn("trade_time",
                                                      iso_instant(F.col("timestamp")))
    delay = ((F.unix_micros("enqueued_time") - F.unix_micros("trade_time")) / F.lit(1e6)) \
        .cast("double")
    rows = t.where(F.col("trade_time").isNotNull()).withColumn("_delay", delay)
    q = rows.groupBy("tradeCaptureSystem").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("_delay", [0.5, 0.99], 10_000).alias("_q"),
        F.count(F.when(F.col("_delay") > F.lit(float(late_seconds)), 1)).alias("late_rows"),
        F.count(F.when(F.col("_delay") < 0, 1)).alias("ahead_rows"))
    return q.select("tradeCaptureSystem", "rows", F.col("_q")[0].alias("p50_delay_seconds"),
                    F.col("_q")[1].alias("p99_delay_seconds"), "late_rows", "ahead_rows")
