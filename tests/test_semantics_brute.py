"""The Spark parse, flag and route jobs agree with a row-by-row statement of the rules."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from tests import brute
from tradeflow.functions.codec import TRADE_FIELDS
from tradeflow.operators.parse import parse_trades
from tradeflow.operators.route import assign_disposition
from tradeflow.operators.validate import flag_illegal

BUS_DDL = "partition_id int, sequence_number bigint, body binary"

# Hand-made bodies covering the odd cases; none of them comes from a real producer.
ODD_BODIES = [
    b'{"tradeId":"a","price":12.5,"quantity":3}', b"{}", b"oops", b"null",
    b'{"tradeId":"a","price":1.5', b'[{"tradeId":"a"}]',
    b'{"tradeId":"a","price":"12.5","quantity":3}', b'{"tradeId":"a","price":2,"quantity":1.0}',
    b'{"tradeId":"a","price":2,"quantity":3000000000}', b'{"tradeId":12,"extra":1}',
    b'{"TRADEID":"a"}', b'{"tradeId":"a","tradeId":"b"}', b'{"tradeId":"a"}{"tradeId":"b"}',
    b'{"tradeId":"a","price":"NaN"}', b'{"tradeId":"a","price":1234567.89}',
    b'{"tradeId":"a","price":"Infinity"}', b"", b"  \n\t", None,
    b'{"assetClass":"equities","tradeCaptureSystem":"System A","symbol":"AAPL","price":0.99999999,'
    b'"quantity":1,"exchange":"NYSE"}',
    b'{"assetClass":"commodities","tradeCaptureSystem":"Desk C","symbol":"OIL","price":0.1,'
    b'"quantity":10,"exchange":"ICE"}',
    b'{"assetClass":"Alerts","tradeCaptureSystem":"Illegal Trades","symbol":"AAPL","price":5,'
    b'"quantity":1,"exchange":"NYSE"}',
    b'{"assetClass":"equities","symbol":"XYZ_CORP","price":5,"quantity":1,"exchange":"NYSE"}',
    '{"assetClass":"equities","tradeCaptureSystem":"Z\\u00fcrich Desk","price":5,"quantity":1,'
    '"symbol":"S","exchange":null}'.encode(),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _check(spark, rows, double=False):
    df = spark.createDataFrame(rows, BUS_DDL)
    price_type = T.DoubleType() if double else T.FloatType()
    out = assign_disposition(flag_illegal(parse_trades(df, price_type=price_type)))
    got = {(r.partition_id, r.sequence_number): r for r in out.collect()}
    assert len(got) == len(rows)
    for pid, seq, body in rows:
        want = brute.parse(body, double=double)
        row = got[(pid, seq)]
        for f in TRADE_FIELDS:
            assert _same(row[f], want[f]), (body, f, row[f], want[f])
        illegal = brute.flag(want)
        assert row.is_illegal == illegal, (body, row.is_illegal, illegal)
        assert (row.disposition, row.route_db, row.route_collection) == brute.route(want, illegal)


def test_odd_bodies(spark):
    _check(spark, [(0, i, b) for i, b in enumerate(ODD_BODIES)])


def test_odd_bodies_double_price(spark):
    _check(spark, [(0, i, b) for i, b in enumerate(ODD_BODIES)], double=True)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_bus_tables(spark, folder, request):
    root = request.getfixturevalue(folder)
    table = pq.read_table(f"{root}/bus_messages.parquet",
                          columns=["partition_id", "sequence_number", "body"])
    rows = list(zip(*[table.column(c).to_pylist() for c in
                      ("partition_id", "sequence_number", "body")]))
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            unique.append(r)
    _check(spark, unique)
