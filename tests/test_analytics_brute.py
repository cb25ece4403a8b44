"""Analytics over current trades against plain Python on the odd-rows tables."""

import math
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.test_profiles_brute import brute_time
from tradeflow.plans import analytics, quality, routing


@pytest.fixture(scope="module")
def current(bus_rows):
    best = {}
    for r in bus_rows:
        if r["tradeId"] is None:
            continue
        k = (r["enqueued_time"], r["partition_id"], r["sequence_number"])
        if r["tradeId"] not in best or k > best[r["tradeId"]][0]:
            best[r["tradeId"]] = (k, r)
    return {t: v[1] for t, v in best.items()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_trader_alert_rates(spark, odd_dir, current):
    want = defaultdict(lambda: [0, 0, 0])
    for r in current.values():
        if r["traderId"] is None:
            continue
        w = want[r["traderId"]]
        w[0] += 1
        w[1] += r["is_illegal"] is True
        w[2] += r["is_illegal"] is None
    got = {r.traderId: [r.trades, r.alerts, r.undetermined]
           for r in analytics.trader_alert_rates(spark, odd_dir).collect()}
    assert got == dict(want)
    top = analytics.top_violating_traders(spark, odd_dir, k=5).collect()
    ranked = sorted(((-v[1], t) for t, v in want.items() if v[1] > 0))[:5]
    assert [(r.rank, r.traderId, r.alerts) for r in top] == \
        [(i + 1, t, -a) for i, (a, t) in enumerate(ranked)]


def _trade_day(r):
    form, instant = brute_time(r["timestamp"])
    return instant.date() if form == "iso" else None


def test_net_position_and_notional(spark, odd_dir, current):
    net = defaultdict(lambda: [0, 0])
    notional = defaultdict(lambda: [0, 0, 0.0])
    for r in current.values():
        if r["disposition"] != "routed":
            continue
        day = _trade_day(r)
        if day is None:
            continue
        n = notional[(r["route_db"], day)]
        n[0] += 1
        if r["price"] is not None and r["quantity"] is not None and not math.isnan(r["price"]):
            n[1] += 1
            n[2] += r["price"] * r["quantity"]
        if r["traderId"] and r["symbol"] is not None and r["quantity"] is not None \
                and r["tradeType"] in ("BUY", "SELL"):
            w = net[(r["traderId"], r["symbol"], day)]
            w[0] += r["quantity"] if r["tradeType"] == "BUY" else -r["quantity"]
            w[1] += 1
    got = {(r.traderId, r.symbol, r.trade_date): [r.net_quantity, r.trades]
           for r in analytics.trader_daily_net_position(spark, odd_dir).collect()}
    assert got == dict(net)
    got_n = {(r.route_db, r.trade_date): (r.trades, r.priced_trades, r.notional)
             for r in analytics.notional_by_class_day(spark, odd_dir).collect()}
    assert set(got_n) == set(notional)
    for k, (t, p, v) in notional.items():
        assert got_n[k][:2] == (t, p) and math.isclose(got_n[k][2], v, rel_tol=1e-9, abs_tol=1e-6)


def test_alert_review_outcomes(spark, odd_dir, current):
    reviews = pq.read_table(f"{odd_dir}/alert_reviews.parquet").to_pylist()
    latest = {}
    for r in reviews:
        if r["tradeId"] is None:
            continue
        k = (r["reviewed_at"], r["review_id"])
        if r["tradeId"] not in latest or k > latest[r["tradeId"]][0]:
            latest[r["tradeId"]] = (k, r["outcome"])
    want = Counter()
    for t, (_, outcome) in latest.items():
        if t not in current:
            verdict = "unknown_trade"
        else:
            v = current[t]["is_illegal"]
            verdict = "illegal" if v is True else "valid" if v is False else "undetermined"
        want[(verdict, outcome)] += 1
    got = {(r.verdict, r.outcome): r.trades
           for r in analytics.alert_review_outcomes(spark, odd_dir).collect()}
    assert got == dict(want)


def test_reconcile_with_store(spark, odd_dir, current):
    store = pq.read_table(f"{odd_dir}/route_store.parquet").to_pylist()
    latest, docs = {}, Counter()
    for d in store:
        if d["tradeId"] is None:
            continue
        docs[d["tradeId"]] += 1
        k = (d["stored_at"], d["doc_id"])
        if d["tradeId"] not in latest or k > latest[d["tradeId"]][0]:
            latest[d["tradeId"]] = (k, d)

    def same(a, b):
        for f in [*brute.FIELDS, "route_db", "route_collection"]:
            x, y = a[f], b[f]
            if isinstance(x, float) and isinstance(y, float):
                if not ((math.isnan(x) and math.isnan(y)) or x == y):
                    return False
            elif x != y:
                return False
        return True

    want = {}
    for t in set(current) | set(latest):
        if t not in latest:
            want[t] = ("bus_only", 0)
        elif t not in current:
            want[t] = ("store_only", docs[t])
        else:
            want[t] = ("same" if same(current[t], latest[t][1]) else "differs", docs[t])
    got = {r.tradeId: (r.status, r.store_docs)
           for r in analytics.reconcile_store_with_bus(spark, odd_dir).collect()}
    assert got == want


def test_duplicate_deliveries_and_late_messages(spark, odd_dir, bus_rows):
    groups = defaultdict(list)
    for r in bus_rows:
        if not r["blank"]:
            groups[r["body"]].append(r)
    want = {}
    for body, rs in groups.items():
        positions = {(r["partition_id"], r["sequence_number"]) for r in rs}
        if len(positions) >= 2:
            first = min(rs, key=lambda r: (r["enqueued_time"], r["partition_id"],
                                           r["sequence_number"]))
            want[(first["partition_id"], first["sequence_number"])] = (
                first["tradeId"], len(positions), len(rs))
    got = {(r.first_partition_id, r.first_sequence_number): (r.tradeId, r.positions, r.landed_rows)
           for r in quality.duplicate_deliveries(spark, odd_dir).collect()}
    assert got == want
    late = 0
    for r in bus_rows:
        form, instant = brute_time(r["timestamp"])
        if form == "iso" and (r["enqueued_time"] - instant).total_seconds() > 3600:
            late += 1
    assert quality.late_messages(spark, odd_dir).count() == late


def _median(values):
    return statistics.median(values)


def test_price_outliers(spark, odd_dir, current):
    by_symbol = defaultdict(list)
    for r in current.values():
        p = r["price"]
        if r["disposition"] == "routed" and r["symbol"] is not None and p is not None \
                and not math.isnan(p) and p > 0:
            by_symbol[r["symbol"]].append((r["tradeId"], p))
    want = set()
    for sym, items in by_symbol.items():
        prices = [p for _, p in items]
        med = _median(prices)
        mad = _median([abs(p - med) for p in prices])
        for t, p in items:
            if mad > 0 and abs(p - med) > 10 * mad:
                want.add(t)
    got = {r.tradeId for r in analytics.price_outliers_per_symbol(spark, odd_dir).collect()}
    assert got == want


def test_trader_symbol_components(spark, odd_dir, bus_rows):
    traders = {r["traderId"] for r in bus_rows if r["traderId"] is not None}
    pairs = {(r["traderId"], r["symbol"]) for r in bus_rows
             if r["traderId"] is not None and r["symbol"] is not None}
    per_symbol = Counter(s for _, s in pairs)
    edges = {(t, s) for t, s in pairs if per_symbol[s] <= 200}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t, s in edges:
        a, b = find(("t", t)), find(("s", s))
        if a != b:
            parent[a] = b
    members = defaultdict(lambda: [set(), set()])
    for t in traders:
        members[find(("t", t))][0].add(t)
    for _, s in edges:
        members[find(("s", s))][1].add(s)
    want = {}
    for ts, ss in members.values():
        for t in ts:
            want[t] = (min(ts), len(ts), len(ss))
    got = {r.traderId: (r.component, r.traders, r.symbols)
           for r in analytics.trader_symbol_components(spark, odd_dir).collect()}
    assert got == want


def test_publisher_quality_and_daily_rates(spark, odd_dir, bus_rows):
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    daily = defaultdict(lambda: [0, 0, 0, 0])
    for r in bus_rows:
        w = want[r["publisher"]]
        w[0] += 1
        w[1] += r["blank"]
        w[2] += (not r["blank"]) and all(r[f] is None for f in brute.FIELDS)
        w[3] += r["disposition"] in ("undetermined", "unroutable")
        w[4] += r["disposition"] == "alert"
        d = daily[(r["enqueued_time"].date(), r["assetClass"])]
        d[0] += 1
        d[1] += r["disposition"] == "alert"
        d[2] += r["disposition"] in ("undetermined", "unroutable")
        d[3] += r["disposition"] == "routed"
    got = {r.publisher: [r.rows, r.empty_body, r.no_fields, r.quarantined, r.alerts]
           for r in routing.publisher_quality_report(spark, odd_dir).collect()}
    assert got == {k: list(map(int, v)) for k, v in want.items()}
    got_d = {(r.day, r.assetClass): [r.rows, r.alerts, r.quarantined, r.routed]
             for r in routing.daily_alert_rate_by_class(spark, odd_dir).collect()}
    assert got_d == {k: list(map(int, v)) for k, v in daily.items()}


def test_capture_system_latency(spark, odd_dir, bus_rows):
    delays = defaultdict(list)
    for r in bus_rows:
        form, instant = brute_time(r["timestamp"])
        if form == "iso":
            delays[r["tradeCaptureSystem"]].append((r["enqueued_time"] - instant).total_seconds())
    got = {r.tradeCaptureSystem: r for r in quality.capture_system_latency(spark, odd_dir).collect()}
    assert set(got) == set(delays)
    for k, d in delays.items():
        r = got[k]
        assert (r.rows, r.late_rows, r.ahead_rows) == \
            (len(d), sum(x > 3600 for x in d), sum(x < 0 for x in d))
        ordered = sorted(d)
        # Small groups fit the sketch whole, so the estimates are exact ranks.
        assert math.isclose(r.p50_delay_seconds, ordered[max(0, math.ceil(0.5 * len(d)) - 1)])
        assert math.isclose(r.p99_delay_seconds, ordered[max(0, math.ceil(0.99 * len(d)) - 1)])
