"""Analytics over the current version of each trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.codec import TRADE_FIELDS
from tradeflow.functions.times import iso_instant, utc_date
from tradeflow.operators.graph import bipartite_components
from tradeflow.operators.route import assign_disposition
from tradeflow.operators.sampling import stratified_sample
from tradeflow.operators.sessions import sessionize
from tradeflow.operators.stats import estimated_quantiles, median_mad
from tradeflow.operators.validate import flag_illegal
from tradeflow.operators.versions import latest_version
from tradeflow.plans.common import BUS_META, disposed, trades
from tradeflow.session import new_run_dir
from tradeflow.sinks.maintenance import merge_documents
from tradeflow.sinks.versions import commit_rows, read_version
from tradeflow.sources.tables import read_table

POS = ("partition_id", "sequence_number")

# Sketch size for distinct-count estimates: 2^16 registers keep the relative
# standard error near 0.4%, and small counts stay exact in list mode.
HLL_LG_K = 16


def current_trades(spark: SparkSession, root: str) -> DataFrame:
    """Latest version per trade id, flagged and routed."""
    latest = latest_version(trades(spark, root, keep=BUS_META))
    return assign_disposition(flag_illegal(latest))


def _routed_priced(spark: SparkSession, root: str) -> DataFrame:
    cur = current_trades(spark, root)
    return (cur.where((F.col("disposition") == "routed") & F.col("symbol").isNotNull()
                      & ~F.isnan("price") & (F.col("price") > 0))
            .withColumn("price_d", F.col("price").cast("double")))


def trader_alert_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per trader: current trades, alerts, undetermined verdicts and alert rate."""
    cur = current_trades(spark, root).where(F.col("traderId").isNotNull())
    return cur.groupBy("traderId").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(F.when(F.col("is_illegal"), 1)).alias("alerts"),
        F.count(F.when(F.col("is_illegal").isNull(), 1)).alias("undetermined"),
    ).withColumn("alert_rate", (F.col("alerts") / F.col("trades")).cast("double"))


def top_violating_traders(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k traders with the most alerted current trades (ties by trader id)."""
    rates = trader_alert_rates(spark, root).where(F.col("alerts") > 0)
    top = rates.orderBy(F.col("alerts").desc(), F.col("traderId").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("alerts").desc(), F.col("traderId").asc())).cast("int"))
    return ranked.select("rank", "traderId", "alerts", "trades")


def trader_daily_net_position(spark: SparkSession, root: str) -> DataFrame:
    """Net bought minus sold quantity per trader, symbol and UTC trade day."""
    cur = current_trades(spark, root).withColumn("trade_time", iso_instant(F.col("timestamp")))
    rows = cur.where((F.col("disposition") == "routed") & F.col("traderId").isNotNull()
                     & F.col("symbol").isNotNull() & F.col("quantity").isNotNull()
                     & F.col("trade_time").isNotNull() & F.col("tradeType").isin("BUY", "SELL"))
    signed = F.when(F.col("tradeType") == "BUY", F.col("quantity").cast("long")) \
        .otherwise(-F.col("quantity").cast("long"))
    return rows.groupBy("traderId", "symbol", utc_date(F.col("trade_time")).alias("trade_date")) \
        .agg(F.sum(signed).alias("net_quantity"), F.count(F.lit(1)).alias("trades"))


def notional_by_class_day(spark: SparkSession, root: str) -> DataFrame:
    """Traded notional and trade counts per destination database and UTC trade day."""
    cur = current_trades(spark, root).withColumn("trade_time", iso_instant(F.col("timestamp")))
    rows = cur.where((F.col("disposition") == "routed") & F.col("trade_time").isNotNull())
    priced = F.col("price").isNotNull() & F.col("quantity").isNotNull() & ~F.isnan("price")
    notional = F.col("price").cast("double") * F.col("quantity").cast("double")
    return rows.groupBy("route_db", utc_date(F.col("trade_time")).alias("trade_date")).agg(
        F.count(F.lit(1)).alias("trades"), F.count(F.when(priced, 1)).alias("priced_trades"),
        F.coalesce(F.sum(F.when(priced, notional)), F.lit(0.0)).alias("notional"))


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Per reviewed trade id, its latest review (greatest reviewed_at, then review_id)."""
    return (reviews.where(F.col("tradeId").isNotNull()).groupBy("tradeId")
            .agg(F.max(F.struct("reviewed_at", "review_id", "outcome")).alias("_r"))
            .select("tradeId", F.col("_r.outcome").alias("outcome"),
                    F.col("_r.reviewed_at").alias("reviewed_at")))


def alert_review_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Automatic verdicts crossed with the latest compliance review outcome."""
    reviewed = latest_reviews(read_table(spark, root, "alert_reviews"))
    cur = current_trades(spark, root).select("tradeId", "is_illegal", F.lit(True).alias("_seen"))
    j = reviewed.join(cur, "tradeId", "left")
    verdict = (F.when(F.col("_seen").isNull(), F.lit("unknown_trade"))
               .when(F.col("is_illegal"), F.lit("illegal"))
               .when(~F.col("is_illegal"), F.lit("valid")).otherwise(F.lit("undetermined")))
    return j.groupBy(verdict.alias("verdict"), "outcome").agg(F.count(F.lit(1)).alias("trades"))


def review_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Alerted current trades that still lack a finished review."""
    reviews = read_table(spark, root, "alert_reviews").where(F.col("tradeId").isNotNull())
    # A review landed twice is one review: pending ones are counted by review_id.
    per_trade = reviews.groupBy("tradeId").agg(
        F.count(F.when(F.col("outcome").isNotNull(), 1)).alias("_done"),
        F.count_distinct(F.when(F.col("outcome").isNull(), F.col("review_id")))
        .alias("_pending"))
    alerted = current_trades(spark, root).where(F.col("is_illegal"))
    j = alerted.join(per_trade, "tradeId", "left").where(F.coalesce("_done", F.lit(0)) == 0)
    return j.select("tradeId", F.col("enqueued_time").alias("alerted_at"), "traderId",
                    F.coalesce("_pending", F.lit(0)).cast("long").alias("pending_reviews"))


def approx_distinct_traders_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct traders per symbol from mergeable HLL sketches."""
    t = trades(spark, root).where(F.col("symbol").isNotNull() & F.col("traderId").isNotNull())
    return t.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("traderId", HLL_LG_K)).cast("double")
        .alias("approx_traders"))


def approx_price_quantiles_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 99th-percentile price per symbol over current routed trades."""
    return estimated_quantiles(_routed_priced(spark, root), "symbol", "price_d", {"p50": 50, "p99": 99})


def heavy_hitter_symbols(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Symbols holding at least ``support`` of bus traffic, in one aggregation pass.

    Counts are combined map-side, so the hot symbol costs one partial row per
    task; the total is a scalar subquery over those counts, not a join.
    """
    t = trades(spark, root).where(F.col("symbol").isNotNull())
    counts = t.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    # The total sums the per-symbol counts, so it reuses their shuffle instead
    # of parsing the bus a second time.
    total = counts.select(F.sum("_n")).scalar()
    return (counts.where(F.col("_n") >= F.lit(support) * total)
            .select("symbol", F.col("_n").cast("double").alias("approx_rows"),
                    total.alias("total")))


def stratified_audit_sample(spark: SparkSession, root: str, k: int = 50,
                            seed: int = 20260302) -> DataFrame:
    """``min(k, n)`` random written trades from every destination, seeded."""
    d = disposed(spark, root)
    items = d.groupBy(*POS, "disposition", "route_db", "route_collection").agg(
        F.count(F.lit(1)).alias("_copies"))
    sample = stratified_sample(items, ["route_db", "route_collection"],
                               [*POS, "disposition"], k=k, seed=seed, copies="_copies")
    return sample.select(*POS, "disposition", "route_db", "route_collection")


def price_outliers_per_symbol(spark: SparkSession, root: str,
                              threshold: float = 10.0) -> DataFrame:
    """Current routed trades far from their symbol's median price, in MADs."""
    rows = _routed_priced(spark, root).select("tradeId", "symbol", "price_d")
    stats = median_mad(rows, "symbol", "price_d")
    j = rows.join(stats, "symbol").where(
        (F.col("mad") > 0)
        & (F.abs(F.col("price_d") - F.col("median")) > F.lit(threshold) * F.col("mad")))
    return j.select("tradeId", "symbol", F.col("price_d").alias("price"), "median", "mad")


def trader_symbol_components(spark: SparkSession, root: str,
                             max_traders: int = 200) -> DataFrame:
    """Communities of traders linked through shared symbols."""
    t = trades(spark, root)
    traders = t.where(F.col("traderId").isNotNull()).select("traderId").distinct()
    pairs = t.where(F.col("traderId").isNotNull() & F.col("symbol").isNotNull()) \
        .select("traderId", "symbol").distinct()
    busy = pairs.groupBy("symbol").agg(F.count(F.lit(1)).alias("_traders"))
    edges = pairs.join(busy.where(F.col("_traders") <= max_traders).select("symbol"), "symbol")
    labels = bipartite_components(edges, "traderId", "symbol")
    comp = traders.join(labels, "traderId", "left") \
        .withColumn("component", F.coalesce("component", "traderId"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("traders"))
    sym = (edges.join(labels, "traderId").select("component", "symbol").distinct()
           .groupBy("component").agg(F.count(F.lit(1)).alias("symbols")))
    return (comp.join(sizes, "component").join(sym, "component", "left")
            .select("traderId", "component", "traders",
                    F.coalesce("symbols", F.lit(0)).cast("long").alias("symbols")))


def trader_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each trader's bus activity split at thirty minutes of silence."""
    t = trades(spark, root, keep=BUS_META).where(F.col("traderId").isNotNull()) \
        .dropDuplicates(list(POS))
    s = sessionize(t, "traderId", "enqueued_time", gap_minutes * 60, distinct_col="symbol")
    return s.select("traderId", "session_start", "session_end", "events",
                    F.col("distinct").cast("long").alias("symbols"))


def store_latest(store: DataFrame) -> DataFrame:
    """Per trade id, the store document with the greatest stored_at, then doc_id."""
    cols = ["route_db", "route_collection", *[f for f in TRADE_FIELDS if f != "tradeId"]]
    return (store.where(F.col("tradeId").isNotNull()).groupBy("tradeId").agg(
        F.max(F.struct("stored_at", "doc_id", *cols)).alias("_d"),
        F.count(F.lit(1)).alias("store_docs"))
        .select("tradeId", "store_docs", *[F.col(f"_d.{c}").alias(c) for c in cols]))


def reconcile_store_with_bus(spark: SparkSession, root: str) -> DataFrame:
    """Each trade's current bus version compared with what the store holds."""
    compared = ["route_db", "route_collection", *[f for f in TRADE_FIELDS if f != "tradeId"]]
    bus = current_trades(spark, root).select("tradeId", *[F.col(c).alias(f"b_{c}")
                                                          for c in compared],
                                             F.lit(True).alias("_on_bus"))
    store = store_latest(read_table(spark, root, "route_store")).select(
        "tradeId", "store_docs", *[F.col(c).alias(f"s_{c}") for c in compared])
    j = bus.join(store, "tradeId", "full_outer")
    same = None
    for c in compared:
        eq = F.col(f"b_{c}").eqNullSafe(F.col(f"s_{c}"))
        same = eq if same is None else same & eq
    status = (F.when(F.col("store_docs").isNull(), F.lit("bus_only"))
              .when(F.col("_on_bus").isNull(), F.lit("store_only"))
              .when(same, F.lit("same")).otherwise(F.lit("differs")))
    return j.select("tradeId", status.alias("status"),
                    F.coalesce("store_docs", F.lit(0)).cast("long").alias("store_docs"))


def upsert_store(store: DataFrame, bus_current: DataFrame, bus_unkeyed: DataFrame) -> DataFrame:
    """The store after merging current bus versions by trade id.

    Every document of a trade id on the bus is replaced by one document holding
    that trade's current version in its current route; bus rows without a trade
    id are added; every other document is kept as it is.
    """
    doc_cols = ["doc_id", "origin", *TRADE_FIELDS, "is_illegal", "route_db", "route_collection"]
    kept = (store.join(bus_current.select("tradeId"), "tradeId", "left_anti")
            .withColumn("origin", F.lit("store")).select(*doc_cols))
    new_doc = F.concat_ws(":", F.lit("bus"), F.col("partition_id").cast("string"),
                          F.col("sequence_number").cast("string"))
    replaced = bus_current.withColumn("doc_id", new_doc).withColumn("origin", F.lit("bus")) \
        .select(*doc_cols)
    copy_no = F.row_number().over(Window.partitionBy(*POS).orderBy(F.lit(1)))
    added = (bus_unkeyed.withColumn("_copy", copy_no)
             .withColumn("doc_id", F.concat_ws(":", new_doc, F.col("_copy").cast("string")))
             .withColumn("origin", F.lit("bus")).select(*doc_cols))
    return kept.unionByName(replaced).unionByName(added)


def upsert_routed_trades(spark: SparkSession, root: str) -> DataFrame:
    """The routed store after merging the latest bus version of each trade.

    Routes that lose documents are written again and new documents are added to theirs; all
    other routes stay as they are. Returns the new version as read back.
    """
    cur = current_trades(spark, root)
    unkeyed = assign_disposition(flag_illegal(
        trades(spark, root).where(F.col("tradeId").isNull())))
    documents = read_table(spark, root, "route_store")
    merged = upsert_store(documents, cur, unkeyed).checkpoint()
    store = new_run_dir(spark, "store")
    before = documents.withColumn("origin", F.lit("store")).select(*merged.columns)
    commit_rows(before, store)
    merge_documents(before, merged, store)
    return read_version(spark, store, merged.schema)


def route_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per route: documents before and after, and how many were added and removed.

    Documents are matched by ``doc_id``; a document that changed route counts
    as removed from its old route and added to its new one.
    """
    keys = ["route_db", "route_collection", "doc_id"]
    b = before.select(*keys).withColumn("_b", F.lit(1))
    a = after.select(*keys).withColumn("_a", F.lit(1))
    j = b.join(a, keys, "full_outer")
    return j.groupBy("route_db", "route_collection").agg(
        F.count(F.col("_b")).alias("docs_before"),
        F.count(F.col("_a")).alias("docs_after"),
        F.count(F.when(F.col("_b").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("_a").isNull(), 1)).alias("removed"))


def upsert_route_changes(spark: SparkSession, root: str) -> DataFrame:
    """What merging the latest bus versions would change in each route of the store."""
    cur = current_trades(spark, root)
    unkeyed = assign_disposition(flag_illegal(
        trades(spark, root).where(F.col("tradeId").isNull())))
    store = read_table(spark, root, "route_store")
    return route_changes(store, upsert_store(store, cur, unkeyed))
