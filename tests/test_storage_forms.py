"""Folder tables, long and hostile names, and repeated runs. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from tradeflow.operators.parse import parse_trades
from tradeflow.plans import routing, streams
from tradeflow.sinks import routed as R
from tradeflow.sinks.docstore import write_accepted
from tradeflow.sources.bus import BUS_SCHEMA

STREAMS = (streams.stream_source, streams.validate_alert_route_stream, streams.land_single_collection_stream,
           streams.route_counts_per_minute_stream, streams.dedup_stream_by_trade_id)


@pytest.fixture(scope="module")
def folder_table(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folder"))
    bus = spark.read.parquet(os.path.join(data_dir, "sf0.001", "bus_messages.parquet"))
    bus.repartition(3).write.parquet(f"{root}/bus_messages.parquet")
    return root


@pytest.mark.parametrize("job", STREAMS, ids=lambda j: j.__name__)
def test_a_folder_of_parts_streams_like_one_file(spark, data_dir, folder_table, job):
    one, parts = job(spark, os.path.join(data_dir, "sf0.001")), job(spark, folder_table)
    assert one.count() > 0
    assert parts.exceptAll(one).count() == 0 and one.exceptAll(parts).count() == 0


def test_an_empty_bus_gives_empty_results(spark, scratch):
    spark.createDataFrame([], BUS_SCHEMA).write.parquet(f"{scratch}/bus_messages.parquet")
    for job in (streams.validate_alert_route_stream, streams.dedup_stream_by_trade_id, streams.symbol_vwap_minute_stream):
        assert job(spark, scratch).count() == 0


def test_long_route_names_are_written_and_read_back(spark, scratch):
    names = ["short", "x" * 300, "a/" * 120, "é" * 130, None]
    df = spark.createDataFrame([(i, "db", n) for i, n in enumerate(names)], "i int, route_db string, route_collection string")
    R.write_routed(df, f"{scratch}/out")
    back = {r.i: r.route_collection for r in R.read_routed(spark, f"{scratch}/out", R.routed_schema(df.schema)).collect()}
    assert back == dict(enumerate(names))
    assert R.read_routed(spark, f"{scratch}/out", R.routed_schema(df.schema), "db", "x" * 300).count() == 1


def test_names_from_the_data_stay_inside_the_store(spark, scratch):
    rows = [("db", "../../outside", 1.5, 1), ("db", f"{scratch}/absolute", float("nan"), None), ("..", "x", None, 3)]
    df = spark.createDataFrame(rows, "route_db string, route_collection string, price double, quantity int")
    root = f"{scratch}/a/b/store"
    for order in (F.col("price"), F.desc("price")):
        status = write_accepted(df.orderBy(order).coalesce(1), root, 0).collect()
    assert sorted(r.status for r in status) == ["failed", "written", "written"]
    assert os.listdir(scratch) == ["a"] and os.listdir(f"{scratch}/a/b") == ["store"]
    docs = sorted(R.read_routed(spark, root, R.routed_schema(df.schema, ("batch_id",))).collect(), key=lambda d: d["quantity"] or 0)
    assert len(docs) == 2 and docs[0]["price"] != docs[0]["price"]
    assert docs[0]["quantity"] is None and repr(docs[1]["quantity"]) == "1"


def test_a_repeated_restart_adds_nothing(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    bus, commits = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("bus_messages", "consumer_commits"))
    counts = []
    for run in range(2):
        routing.resume_validated_router(bus, commits, "validated-router", f"{scratch}/out", f"{scratch}/commits{run}")
        counts.append(spark.read.parquet(f"{scratch}/out").count())
    assert counts[0] == counts[1] > 0
    done = bus.groupBy("partition_id").agg(F.max("sequence_number").alias("end_sequence_number")).withColumns(
        {"consumer_group": F.lit("g"), "batch_id": F.lit(0).cast("long"), "committed_at": F.current_timestamp()})
    routing.resume_validated_router(bus, done, "g", f"{scratch}/none", f"{scratch}/commits-none")
    # With nothing left to do there is no progress to log.
    both = commits.unionByName(spark.read.parquet(f"{scratch}/commits1"))
    routing.resume_validated_router(bus, both, "validated-router", f"{scratch}/out", f"{scratch}/commits-again")
    assert spark.read.parquet(f"{scratch}/commits1").count() > 0 == spark.read.parquet(f"{scratch}/commits-again").count()
