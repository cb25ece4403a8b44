"""Per-class and per-route aggregations against plain Python on the odd-rows bus."""

import math
from collections import Counter, defaultdict

import numpy as np

from tests import brute

from tradeflow.plans import routing, validation


def test_rule_lookup_and_classes(spark, odd_dir, bus_rows):
    counts = Counter(r["assetClass"] for r in bus_rows)
    got = {r.assetClass: (r.rows, r.has_rules, r.min_price) for r in
           validation.rule_lookup(spark, odd_dir).collect()}
    want = {c: (n, c in brute.CATALOG, brute.CATALOG[c][0] if c in brute.CATALOG else None)
            for c, n in counts.items()}
    assert got == want
    valid = Counter(r["assetClass"] for r in bus_rows if r["is_illegal"] is False)
    assert {r.assetClass: r.rows for r in routing.distinct_classes(spark, odd_dir).collect()} \
        == dict(valid)
    pairs = Counter((r["assetClass"], r["tradeCaptureSystem"]) for r in bus_rows
                    if r["is_illegal"] is False)
    got_pairs = {(r.assetClass, r.tradeCaptureSystem): (r.rows, r.route_db, r.route_collection)
                 for r in routing.distinct_routes(spark, odd_dir).collect()}
    assert got_pairs == {k: (n, brute.norm(k[0]), brute.norm(k[1])) for k, n in pairs.items()}


def test_route_names_defaults_and_slices(spark, odd_dir, bus_rows):
    want = {("class", r["assetClass"]) for r in bus_rows} | \
        {("system", r["tradeCaptureSystem"]) for r in bus_rows}
    got = {(r.key_kind, r.raw): r.normalized
           for r in routing.normalize_route_names(spark, odd_dir).collect()}
    assert got == {k: brute.norm(k[1]) for k in want}
    kept = Counter((r["assetClass"], r["tradeCaptureSystem"]) for r in bus_rows if not r["blank"])
    got_d = {(r.assetClass, r.tradeCaptureSystem): (r.database, r.collection, r.rows)
             for r in routing.default_routes(spark, odd_dir).collect()}
    assert got_d == {k: (k[0] if k[0] is not None else "default_database",
                         k[1] if k[1] is not None else "default_collection", n)
                     for k, n in kept.items()}
    slice_rows = [r for r in bus_rows if r["is_illegal"] is False
                  and r["assetClass"] == "equities" and r["tradeCaptureSystem"] == "Atlas OMS"]
    assert routing.route_slice(spark, odd_dir).count() == len(slice_rows)


def test_collisions_and_reserved(spark, odd_dir, bus_rows):
    routes = defaultdict(lambda: [set(), 0])
    reserved = Counter()
    for r in bus_rows:
        if r["disposition"] == "routed":
            w = routes[(r["route_db"], r["route_collection"])]
            w[0].add((r["assetClass"], r["tradeCaptureSystem"]))
            w[1] += 1
        if r["is_illegal"] is False and brute.norm(r["assetClass"]) in ("alerts", "quarantine"):
            reserved[(r["assetClass"], r["tradeCaptureSystem"])] += 1
    got = {(r.route_db, r.route_collection): (r.raw_pairs, r.rows)
           for r in routing.route_collisions(spark, odd_dir).collect()}
    assert got == {k: (len(v[0]), v[1]) for k, v in routes.items() if len(v[0]) >= 2}
    got_r = {(r.assetClass, r.tradeCaptureSystem): r.rows
             for r in routing.reserved_route_conflicts(spark, odd_dir).collect()}
    assert got_r == dict(reserved)


def test_rule_hits(spark, odd_dir, bus_rows):
    hits, traders, misses, bypass = Counter(), defaultdict(set), {}, defaultdict(lambda: [0, 0])
    for r in bus_rows:
        rules = brute.CATALOG.get(r["assetClass"]) if r["assetClass"] is not None else None
        if rules:
            checks = brute.checks(r, rules)
            if checks[2]:
                hits[(r["assetClass"], r["symbol"])] += 1
                if r["traderId"] is not None:
                    traders[(r["assetClass"], r["symbol"])].add(r["traderId"])
            if checks[3] is not False:
                k = (r["assetClass"], r["exchange"])
                n, unknown = misses.get(k, (0, False))
                misses[k] = (n + 1, unknown or checks[3] is None)
        norm = brute.norm(r["assetClass"])
        if r["assetClass"] not in brute.CATALOG and norm in brute.CATALOG:
            b = bypass[(r["assetClass"], norm)]
            b[0] += 1
            b[1] += brute.or3(brute.checks(r, brute.CATALOG[norm])) is True
    got = {(r.assetClass, r.symbol): (r.rows, r.traders)
           for r in validation.restricted_symbol_hits(spark, odd_dir).collect()}
    assert got == {k: (n, len(traders[k])) for k, n in hits.items()}
    got_m = {(r.assetClass, r.exchange): (r.rows, r.unknown)
             for r in validation.exchange_allowlist_misses(spark, odd_dir).collect()}
    assert got_m == misses
    got_b = {(r.assetClass, r.routed_class): [r.rows, r.would_flag]
             for r in validation.rule_bypass_candidates(spark, odd_dir).collect()}
    assert got_b == {k: v for k, v in bypass.items()}


def test_float_precision_and_sides(spark, odd_dir, bus_rows):
    want = set()
    for r in bus_rows:
        d = brute.parse(r["body"], double=True)
        flipped = dict(r, price=d["price"])
        if brute.flag(r) != brute.flag(flipped):
            want.add((r["partition_id"], r["sequence_number"]))
    got = {(r.partition_id, r.sequence_number)
           for r in validation.float_precision_verdicts(spark, odd_dir).collect()}
    assert got == want
    sides = Counter(r["tradeType"] for r in bus_rows if r["tradeType"] not in ("BUY", "SELL"))
    from tradeflow.plans import quality
    assert {r.tradeType: r.rows for r in quality.invalid_trade_types(spark, odd_dir).collect()} \
        == dict(sides)
    nan_rows = sum(1 for r in bus_rows if r["price"] is not None and math.isnan(r["price"]))
    assert validation.nan_price_trades(spark, odd_dir).count() == nan_rows
    assert float(np.float32(0.1)) > 0.1


def test_quarantine_report(spark, odd_dir, bus_rows):
    want = defaultdict(list)
    for r in bus_rows:
        if r["disposition"] in ("undetermined", "unroutable"):
            if r["blank"]:
                reason = "empty_body"
            elif all(r[f] is None for f in brute.FIELDS):
                reason = "no_fields"
            else:
                reason = r["disposition"]
            want[(reason, r["tradeCaptureSystem"])].append(r["enqueued_time"])
    got = {(r.reason, r.tradeCaptureSystem): (r.rows, r.first_seen, r.last_seen)
           for r in routing.quarantine_report(spark, odd_dir).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}
