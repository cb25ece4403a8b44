"""Live feeds and document stores by format and options. Feed, store and rows are made up for the tests."""

import glob
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, DataSourceWriter, InputPartition, WriterCommitMessage

from tradeflow.operators.parse import parse_trades
from tradeflow.plans import streams
from tradeflow.sinks.stores import Store, append_to_store, feed_stores, read_store, start_store_stream
from tradeflow.streaming import router as S

COLUMNS = {"partition_id": "shard", "sequence_number": "number", "enqueued_time": "at", "body": "value"}


class WireFeed(DataSource):
    """A live feed without a path: it serves the events of a table under names of its own."""

    @classmethod
    def name(cls):
        return "wire"

    def schema(self):
        return "shard string, number long, at timestamp, value binary"

    def streamReader(self, schema):
        return WireReader(self.options["endpoint"])


class WireReader(DataSourceStreamReader):
    def __init__(self, table):
        self.table = table

    def initialOffset(self):
        return {"row": 0}

    def latestOffset(self):
        return {"row": pq.read_metadata(self.table).num_rows}

    def partitions(self, start, end):
        middle = (start["row"] + end["row"]) // 2
        return [InputPartition((start["row"], middle)), InputPartition((middle, end["row"]))]

    def read(self, partition):
        first, last = partition.value
        table = pq.read_table(self.table, columns=["partition_id", "sequence_number", "enqueued_time", "body"])
        for row in table.slice(first, last - first).to_pylist():
            yield str(row["partition_id"]), row["sequence_number"], row["enqueued_time"], row["body"]


class DocumentStore(DataSource):
    """A store that keeps one document for each ``_id``, wherever the connection says."""

    @classmethod
    def name(cls):
        return "documents"

    def writer(self, schema, overwrite):
        return DocumentWriter(self.options)


class DocumentWriter(DataSourceWriter):
    def __init__(self, options):
        self.folder = os.path.join(options["connection"], options["db"], options["coll"])

    def write(self, rows):
        os.makedirs(self.folder, exist_ok=True)
        for row in rows:
            with open(f"{self.folder}/{row['_id']}", "w") as f:
                json.dump(row.asDict(), f)
        return WriterCommitMessage()


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _counted(df):
    return Counter(tuple(str(v) for v in row) for row in df.collect())


def test_a_feed_without_a_path_delivers_the_rows_of_the_table(spark, scratch, small):
    spark.dataSource.register(WireFeed)
    options = {"endpoint": f"{small}/bus_messages.parquet"}
    want = S.validated_rows(spark.read.parquet(options["endpoint"])).select(S.disposition_schema().names)
    S.run_to_end(S.start_validated_router(spark, "wire", options, f"{scratch}/out", f"{scratch}/ckpt", source_columns=COLUMNS))
    from tradeflow.sinks.routed import read_routed
    assert _counted(read_routed(spark, f"{scratch}/out", S.disposition_schema())) == _counted(want)
    fed = streams.feed_several_stores_stream(spark, small, "wire", options, COLUMNS)
    assert _counted(fed.where("store = 'second'").drop("store")) == _counted(want)


def _odd_rows(spark):
    rows = [(0, 1, "a", " x\t", "007", "", float("nan"), 0), (0, 1, "a", " x\t", "007", "", float("nan"), 0),
            (0, 2, None, "é\n \"", "Ünï/co de", None, 1234567.89, -1), (1, 3, "NaN", "null", "1.0", "{}", 0.1, None),
            (1, 4, "b", "x", "y" * 300, "\x01", float("inf"), 2**31 - 1)]
    df = spark.createDataFrame(rows, "partition_id int, sequence_number long, tradeId string, assetClass string, tradeCaptureSystem string, "
                                     "symbol string, price float, quantity int")
    return df.selectExpr("*", "assetClass as route_db", "tradeCaptureSystem as route_collection")


def test_every_format_keeps_every_value_and_retries_add_nothing(spark, scratch):
    rows = _odd_rows(spark)
    stores = [Store(f, f, {"path": f"{scratch}/{f}"}) for f in ("parquet", "json", "orc")]
    for times in (1, 2):
        for _ in range(times):
            feed_stores(stores)(rows, times)
        for store in stores:
            assert _counted(read_store(spark, store, rows.schema)) == _counted(rows.select(rows.schema.names)) + (
                _counted(rows) if times == 2 else Counter())


def test_a_failing_store_stops_the_batch_and_the_next_attempt_repairs_it(spark, scratch):
    rows = _odd_rows(spark)
    good, bad = Store("good", "json", {"path": f"{scratch}/good"}), Store("bad", "no_such_format")
    with pytest.raises(Exception, match="no_such_format"):
        feed_stores([good, bad])(rows, 0)
    late = Store("late", "parquet", {"path": f"{scratch}/late"})
    feed_stores([good, late])(rows, 0)
    assert _counted(read_store(spark, good, rows.schema)) == _counted(read_store(spark, late, rows.schema)) == _counted(rows)
    with pytest.raises(ValueError):
        feed_stores([good, good])


def test_other_formats_get_destinations_as_options_and_stable_ids(spark, scratch):
    spark.dataSource.register(DocumentStore)
    store = Store("docs", "documents", {"connection": f"{scratch}/docs"}, ("db", "coll"))
    rows = _odd_rows(spark).where("price < 1e9 or isnan(price)").selectExpr("* except (route_db, route_collection)", "'d' as route_db",
                                                                           "if(quantity = 0, 'zero', 'more') as route_collection")
    for _ in range(2):
        feed_stores([store])(rows, 7)
    found = {os.path.relpath(p, f"{scratch}/docs") for p in glob.glob(f"{scratch}/docs/*/*/*")}
    assert found == {"d/zero/0-1-7-1", "d/zero/0-1-7-2", "d/more/0-2-7-1", "d/more/1-3-7-1"}


def test_one_named_destination_in_batch_and_as_a_stream(spark, scratch, small):
    store = Store("files", "json", {"path": f"{scratch}/store", "compression": "gzip"})
    bus = S.open_bus_stream(spark, "parquet", streams.bus_files(small))
    S.run_to_end(start_store_stream(parse_trades(bus), store, "Trades", "Collection1", f"{scratch}/ckpt"))
    want = parse_trades(spark.read.parquet(f"{small}/bus_messages.parquet"))
    read = lambda: spark.read.schema(want.schema).json(f"{scratch}/store/Trades/Collection1/*.json.gz")
    assert _counted(read()) == _counted(want)
    append_to_store(want, store, "Trades", "Collection1")
    assert read().count() == 2 * want.count()
