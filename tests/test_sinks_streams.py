"""Writers and streaming jobs: names survive, retries and restarts add nothing."""

import glob
import json
import os
from collections import Counter
from urllib.parse import quote

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests import brute
from tradeflow.functions.codec import TRADE_FIELDS
from tradeflow.operators.parse import parse_trades
from tradeflow.operators.route import assign_disposition
from tradeflow.operators.validate import flag_illegal
from tradeflow.sinks import routed as R
from tradeflow.sinks.docstore import insert_by_route
from tradeflow.sources.bus import BUS_SCHEMA
from tradeflow.streaming import router as S

POS = ["partition_id", "sequence_number"]


def _bus_files(spark, src_root, scratch, parts=3):
    """Lay the bus table out as several files, one per landing."""
    table = pq.read_table(f"{src_root}/bus_messages.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"bus-{i:03d}.parquet"))
    return landing, table


def _positions(df):
    return Counter((r.partition_id, r.sequence_number, r.disposition, r.route_db,
                    r.route_collection) for r in df.collect())


def _ids(df):
    return Counter((r.partition_id, r.sequence_number, r.tradeId) for r in df.collect())


def test_route_names_survive_write(spark, scratch):
    # Made-up destinations with awkward names.
    names = [("db", "007"), ("db", "a/b"), ("db", "tab\there"), ("zürich", "ōsaka__book")]
    rows = [(f"T{i}", *n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "tradeId string, route_db string, route_collection string")
    R.write_routed(df, f"{scratch}/out")
    back = R.read_routed(spark, f"{scratch}/out", R.routed_schema(df.schema))
    assert sorted(tuple(r) for r in back.select("tradeId", *R.ROUTE_COLUMNS).collect()) == \
        sorted(rows)


def test_alert_sink_writes_nothing_without_alerts(spark, scratch):
    df = spark.createDataFrame([("T1", False)], "tradeId string, is_illegal boolean")
    R.write_alerts(df, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out/route_db=alerts")
    back = R.read_routed(spark, f"{scratch}/out", R.routed_schema(df.schema), "alerts")
    assert back.count() == 0


def test_append_twice_doubles(spark, scratch):
    df = spark.createDataFrame([("T1",), ("T1",)], "tradeId string")
    R.append_to_route(df, f"{scratch}/out", "trades", "manual_load")
    R.append_to_route(df, f"{scratch}/out", "trades", "manual_load")
    back = R.read_routed(spark, f"{scratch}/out", R.routed_schema(df.schema), "trades",
                         "manual_load")
    assert back.count() == 4


class FolderClient:
    """A client of a made-up document store: one file for each bulk insert, replaced when it comes again."""

    def __init__(self, root):
        self.root = root

    def insert_many(self, database, collection, docs, part):
        if database == "bad.name":
            return "refused"
        folder = os.path.join(self.root, quote(database, safe=""), quote(collection, safe=""))
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{part}", "w") as f:
            json.dump([[d["partition_id"], d["sequence_number"]] for d in docs], f)

    def stored(self):
        return Counter(tuple(d) for path in glob.glob(f"{self.root}/*/*/*") for d in json.load(open(path)))


def test_a_client_returns_rejects_and_survives_retries(spark, scratch, sf001):
    rows = assign_disposition(flag_illegal(parse_trades(
        spark.read.parquet(f"{sf001}/bus_messages.parquet"))))
    # One made-up route name that a document store refuses.
    rows = rows.withColumn("route_db", F.when(F.col("sequence_number") % 97 == 0,
                                              F.lit("bad.name")).otherwise(F.col("route_db")))
    store_root = f"{scratch}/store"
    written = Counter()
    for batch_id in range(2):
        status = insert_by_route(rows, lambda: FolderClient(store_root), keep=[*POS, "route_db", "route_collection"],
                                 doc_columns=[*POS, *TRADE_FIELDS], batch_id=batch_id)
        first = status.collect()
        second = status.collect()
        assert len(first) == rows.count() == len(second)
        failed = [r for r in first if r.status == "failed"]
        assert failed and all(r.route_db == "bad.name" and r.error for r in failed)
        written += Counter((r.partition_id, r.sequence_number) for r in first if r.status == "written")
        assert FolderClient(store_root).stored() == written


def test_best_effort_routing_of_the_bus(spark, odd_dir, bus_rows):
    from tradeflow.plans import streams
    want = Counter()
    for r in bus_rows:
        if not r["blank"]:
            t = brute.parse(r["body"], double=True)
            want[(r["partition_id"], r["sequence_number"], t["tradeId"], str(t["price"]), t["quantity"],
                  "default_database" if t["assetClass"] is None else t["assetClass"],
                  "default_collection" if t["tradeCaptureSystem"] is None else t["tradeCaptureSystem"])] += 1
    got = streams.best_effort_raw_routing(spark, odd_dir).collect()
    assert Counter((r.partition_id, r.sequence_number, r.tradeId, str(r.price), r.quantity, r.database, r.collection) for r in got) == want
    assert {r.status for r in got} == {"written", "failed"}


def test_a_continuous_run_ends_after_its_time(spark, scratch, sf001):
    landing, table = _bus_files(spark, sf001, scratch)
    start = lambda name: S.start_raw_copy(spark, "parquet", {"path": landing}, f"{scratch}/{name}", f"{scratch}/{name}-ckpt", trigger="1 second")
    assert not S.run_to_end(start("stopped"), 5).isActive
    query = S.run_to_end(start("waited"), 1, stop_on_timeout=False)
    assert query.isActive
    query.processAllAvailable()
    query.stop()
    assert spark.read.parquet(f"{scratch}/waited").count() == table.num_rows


def test_flagship_stream_equals_batch_and_restarts_cleanly(spark, scratch, sf001):
    landing, table = _bus_files(spark, sf001, scratch)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    opts = {"path": landing}
    q = S.run_to_end(S.start_validated_router(spark, "parquet", opts, out, ckpt,
                                              max_per_trigger=1))
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 3
    written = R.read_routed(spark, out, S.disposition_schema())
    batch = assign_disposition(flag_illegal(parse_trades(
        spark.read.parquet(f"{sf001}/bus_messages.parquet"))))
    assert _positions(written) == _positions(batch)
    S.run_to_end(S.start_validated_router(spark, "parquet", opts, out, ckpt))
    assert R.read_routed(spark, out, S.disposition_schema()).count() == table.num_rows
    pq.write_table(table.slice(0, 10), os.path.join(landing, "bus-late.parquet"))
    S.run_to_end(S.start_validated_router(spark, "parquet", opts, out, ckpt))
    assert R.read_routed(spark, out, S.disposition_schema()).count() == table.num_rows + 10


def test_resume_records_progress(spark, scratch, sf001):
    from tradeflow.plans.routing import resume_validated_router, uncommitted
    bus = spark.read.parquet(f"{sf001}/bus_messages.parquet")
    commits = spark.read.parquet(f"{sf001}/consumer_commits.parquet")
    resume_validated_router(bus, commits, "validated-router", f"{scratch}/out",
                            f"{scratch}/commits")
    todo = uncommitted(bus, commits, "validated-router").count()
    assert spark.read.parquet(f"{scratch}/out").count() == todo
    after = commits.unionByName(spark.read.parquet(f"{scratch}/commits"))
    assert uncommitted(bus, after, "validated-router").count() == 0


def test_restart_after_write_before_commit_adds_nothing(spark, scratch, sf001):
    landing, table = _bus_files(spark, sf001, scratch)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    S.run_to_end(S.start_validated_router(spark, "parquet", {"path": landing}, out, ckpt,
                                          max_per_trigger=1))
    # Simulate a crash after the last batch was written but before it was
    # committed: drop that batch's commit marker, then restart.
    commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    os.remove(f"{ckpt}/commits/{commits[-1]}")
    crc = f"{ckpt}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    S.run_to_end(S.start_validated_router(spark, "parquet", {"path": landing}, out, ckpt))
    back = R.read_routed(spark, out, S.disposition_schema())
    assert back.count() == table.num_rows
    assert back.groupBy(*POS).count().where("count > 1").count() == \
        spark.read.parquet(landing).groupBy(*POS).count().where("count > 1").count()


def test_normalized_stream_and_publisher(spark, scratch, sf001):
    landing, table = _bus_files(spark, sf001, scratch, parts=2)
    out = f"{scratch}/routes"
    S.run_to_end(S.start_validated_router(spark, "parquet", {"path": landing}, out,
                                          f"{scratch}/ck1", normalize_classes=True))
    back = R.read_routed(spark, out, S.disposition_schema())
    assert back.count() == table.num_rows
    fixed = back.where("assetClass = 'Fixed Income' and symbol = 'ILLEGAL_BOND'")
    assert fixed.where("is_illegal is not true").count() == 0
    bus = spark.readStream.format("parquet").schema(BUS_SCHEMA).load(landing)
    routed = S.validated_rows(bus).where("disposition = 'routed'")
    S.run_to_end(S.start_publisher(routed, f"{scratch}/ck2", path=f"{scratch}/msgs"))
    msgs = spark.read.parquet(f"{scratch}/msgs")
    batch_routed = S.validated_rows(spark.read.parquet(landing)).where("disposition = 'routed'")
    assert msgs.count() == batch_routed.count()
    assert msgs.where(F.col("body").isNull()).count() == 0
    assert msgs.where(~F.col("partition_key").eqNullSafe(
        F.get_json_object(F.col("body").cast("string"), "$.symbol"))).count() == 0
