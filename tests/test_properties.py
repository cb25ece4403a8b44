"""Property tests: encoding round-trips, and every trade gets exactly one route."""

import math

import numpy as np

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import brute
from tradeflow.functions.codec import TRADE_FIELDS, encode_trade
from tradeflow.operators.parse import parse_trades
from tradeflow.operators.route import assign_disposition
from tradeflow.operators.validate import flag_illegal

DDL = ("tradeId string, assetClass string, tradeCaptureSystem string, symbol string, "
       "price float, quantity int, tradeType string, timestamp string, traderId string, "
       "exchange string")

# Made-up field values mixing real catalog names with awkward text.
CLASSES = st.sampled_from(["equities", "fixed_income", "commodities", "real_estate",
                           "Fixed Income", " equities", "EQUITIES", "crypto", "Alerts",
                           "quarantine", ""]) | st.none()
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12) | st.none()
NAMES = st.sampled_from(["Atlas OMS", "atlas_oms", "Desk 7", "a/b", "007", "tab\there",
                         "Zürich Desk", "", " "]) | st.none()
SYMBOLS = st.sampled_from(["XYZ_CORP", "ILLEGAL_BOND", "FAKE_LAND", "ILLEGAL_OIL", "QNTX",
                           "xyz_corp"]) | TEXT
EXCHANGES = st.sampled_from(["NYSE", "nyse", "NYSE ", "CORP_BONDS", "COMEX", "REDFIN",
                             "OTC"]) | st.none()
PRICES = st.floats(width=32, allow_nan=True, allow_infinity=True) | st.none() | \
    st.sampled_from([0.1, 0.09, 1.0, 0.99999999, 10.0, 999.99, 1000.0])
QUANTITIES = st.integers(min_value=-2**31, max_value=2**31 - 1) | st.none() | \
    st.sampled_from([0, 1, 9, 10, 999, 1000])

TRADES = st.tuples(TEXT, CLASSES, NAMES, SYMBOLS, PRICES, QUANTITIES, TEXT, TEXT, TEXT,
                   EXCHANGES)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        b = float(np.float32(b))
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(TRADES, min_size=20, max_size=120))
def test_encode_then_parse_restores_every_field(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "seq int, " + DDL)
    encoded = df.select("seq", encode_trade(*TRADE_FIELDS).alias("body"))
    back = {r.seq: r for r in parse_trades(encoded, keep=("seq",)).collect()}
    for i, r in enumerate(rows):
        for f, v in zip(TRADE_FIELDS, r):
            assert _same(back[i][f], v), (f, v, back[i][f])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(TRADES, min_size=20, max_size=120))
def test_every_trade_gets_one_route(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "seq int, " + DDL)
    out = {r.seq: r for r in assign_disposition(flag_illegal(df)).collect()}
    for i, r in enumerate(rows):
        t = dict(zip(TRADE_FIELDS, r))
        t["price"] = None if t["price"] is None else float(np.float32(t["price"]))
        illegal = brute.flag(t)
        assert out[i].is_illegal == illegal
        assert (out[i].disposition, out[i].route_db, out[i].route_collection) == \
            brute.route(t, illegal)
        if out[i].disposition == "routed":
            assert out[i].route_db not in ("alerts", "quarantine")
