"""Rule checks, verdicts and routes on hand-built trades, plus laws over real tables."""

import math

from pyspark.sql import functions as F

from tradeflow.functions.routing import normalize_name
from tradeflow.functions.rules import BUILTIN_CATALOG
from tradeflow.operators.route import assign_disposition
from tradeflow.operators.validate import add_rule_checks, flag_illegal, flag_normalized, \
    flag_with_rule_table
from tradeflow.plans import routing, validation

DDL = ("tradeId string, assetClass string, tradeCaptureSystem string, symbol string, "
       "price float, quantity int, exchange string")

# (class, system, symbol, price, quantity, exchange, is_illegal, route)
CASES = [
    ("equities", "System A", "AAPL", 1.0, 1, "NYSE", False, "equities/system_a"),
    ("equities", "System A", "AAPL", 0.99, 1, "NYSE", True, "alerts/illegal_trades"),
    ("equities", "System A", "AAPL", 5.0, 0, "LSE", True, "alerts/illegal_trades"),
    ("equities", "System A", "XYZ_CORP", 5.0, 1, "NYSE", True, "alerts/illegal_trades"),
    ("equities", "System A", "AAPL", 5.0, 1, "nyse", True, "alerts/illegal_trades"),
    ("equities", "system_a", "ILLEGAL_BOND", 5.0, 1, "NYSE", False, "equities/system_a"),
    ("fixed_income", "System B", "UST10", 10.0, 1000, "CORP_BONDS", False, "fixed_income/system_b"),
    ("fixed_income", "System B", "UST10", 10.0, 999, "CORP_BONDS", True, "alerts/illegal_trades"),
    ("commodities", "Desk C", "OIL", 0.1, 10, "ICE", False, "commodities/desk_c"),
    ("commodities", "Desk C", "OIL", 0.09, 10, "ICE", True, "alerts/illegal_trades"),
    ("real_estate", "Desk C", "LOT1", 1000.0, 1, "REDFIN", False, "real_estate/desk_c"),
    ("real_estate", "Desk C", "LOT1", 999.99, 1, "REDFIN", True, "alerts/illegal_trades"),
    ("crypto", "Desk C", "XYZ_CORP", -1.0, -1, "OTC", False, "crypto/desk_c"),
    ("equities", "System A", "AAPL", None, 1, "NYSE", None, "quarantine/undetermined"),
    ("equities", "System A", "AAPL", 5.0, 1, None, None, "quarantine/undetermined"),
    ("equities", "System A", "XYZ_CORP", None, 1, "NYSE", True, "alerts/illegal_trades"),
    ("Fixed Income", "System B", "ILLEGAL_BOND", 1.0, 1, "OTC", False, "fixed_income/system_b"),
    (None, None, "AAPL", 170.12, 100, "NASDAQ", False, "quarantine/unroutable"),
    ("equities", None, "AAPL", 5.0, 1, "NYSE", False, "quarantine/unroutable"),
    ("equities", None, "XYZ_CORP", 5.0, 1, "NYSE", True, "alerts/illegal_trades"),
    ("equities", "System A", "AAPL", 0.99999999, 1, "NYSE", False, "equities/system_a"),
    ("equities", "System A", "AAPL", math.nan, 1, "NYSE", False, "equities/system_a"),
    ("Alerts", "Illegal Trades", "AAPL", 5.0, 1, "NYSE", False, "quarantine/unroutable"),
    ("equities", "", "AAPL", 5.0, 1, "NYSE", False, "quarantine/unroutable"),
]


def _frame(spark):
    rows = [(f"T{i}", *c[:6]) for i, c in enumerate(CASES)]
    return spark.createDataFrame(rows, DDL)


def test_verdicts_and_routes(spark):
    out = assign_disposition(flag_illegal(_frame(spark))).orderBy(
        F.expr("int(substr(tradeId, 2))")).collect()
    for row, case in zip(out, CASES):
        assert row.is_illegal == case[6], (case, row.is_illegal)
        assert f"{row.route_db}/{row.route_collection}" == case[7], (case, row)


def test_rule_table_agrees_with_catalog_on_builtin_classes(spark, sf001):
    rules = spark.read.parquet(f"{sf001}/asset_rules.parquet")
    df = _frame(spark)
    a = flag_illegal(df).select("tradeId", F.col("is_illegal").alias("a"))
    b = flag_with_rule_table(df, rules).select("tradeId", F.col("is_illegal").alias("b"))
    j = a.join(b, "tradeId").collect()
    assert len(j) == len(CASES)
    assert all((r.a is None and r.b is None) or r.a == r.b for r in j)


def test_rule_table_empty_list_never_flags(spark):
    rules = spark.createDataFrame(
        [("x", 0.0, 0, [], [])],
        "assetClass string, min_price double, min_quantity int, "
        "restricted_symbols array<string>, allowed_exchanges array<string>")
    df = spark.createDataFrame([("T1", "x", "s", None, 1.0, 1, None)], DDL)
    assert flag_with_rule_table(df, rules).first().is_illegal is False


def test_checks_are_null_outside_catalog(spark):
    out = add_rule_checks(_frame(spark)).where(F.col("assetClass") == "crypto").first()
    assert [out.low_price, out.low_quantity, out.restricted_symbol, out.bad_exchange] == \
        [None, None, None, None]


def test_normalized_dispatch_closes_bypass(spark):
    df = spark.createDataFrame([("T1", "Fixed Income", "S", "ILLEGAL_BOND", 50.0, 5000, "CORP_BONDS"),
                                ("T2", " equities", "S", "XYZ_CORP", 5.0, 1, "NYSE"),
                                ("T3", "EQUITIES", "S", "XYZ_CORP", 5.0, 1, "NYSE")], DDL)
    got = {r.tradeId: (r.rule_class, r.is_illegal) for r in flag_normalized(df).collect()}
    assert got == {"T1": ("fixed_income", True), "T2": (None, False), "T3": ("equities", True)}


def test_route_names(spark):
    # Made-up names that exercise spaces, tabs, slashes, digits and non-ASCII letters.
    names = ["System A", "A  B", " X ", "a/b", "007", "Legacy\tBridge", "Zürich Desk", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.m for r in df.select(normalize_name("n").alias("m")).collect()]
    assert got == ["system_a", "a__b", "_x_", "a/b", "007", "legacy\tbridge", "zürich_desk", None]


def test_one_disposition_per_row_and_totals(spark, sf001):
    summary = routing.route_summary(spark, sf001).collect()
    bus_rows = spark.read.parquet(f"{sf001}/bus_messages.parquet").count()
    assert sum(r.rows for r in summary) == bus_rows
    for r in summary:
        if r.disposition == "routed":
            assert r.route_db not in ("alerts", "quarantine", "", None)
            assert r.route_collection not in ("", None)
        elif r.disposition == "alert":
            assert (r.route_db, r.route_collection) == ("alerts", "illegal_trades")
        else:
            assert (r.route_db, r.route_collection) == ("quarantine", r.disposition)


def test_violation_counts_cover_every_class(spark, sf001):
    rows = validation.violation_counts_by_class(spark, sf001).collect()
    assert sorted(r.assetClass for r in rows) == sorted(BUILTIN_CATALOG)
    split = {r.side: r.rows for r in routing.split_verdict(spark, sf001).collect()}
    assert sum(r.illegal for r in rows) == split["illegal"]


def test_reroute_keeps_every_quarantined_row(spark, sf001):
    q = routing.quarantine_with_raw_text(spark, sf001).count()
    r = routing.reroute_quarantine(spark, sf001)
    assert r.count() == q
    assert r.where("new_disposition = 'routed' and route_db in ('alerts', 'quarantine')") \
        .count() == 0


def test_exchange_spelling_variants(spark, sf001):
    rows = validation.exchange_spelling_variants(spark, sf001).collect()
    for r in rows:
        assert r.exchange != r.canonical and r.exchange.strip().upper() == r.canonical
        assert r.canonical in BUILTIN_CATALOG[r.assetClass].allowed_exchanges
        assert 0 <= r.legal_when_canonical <= r.rows
