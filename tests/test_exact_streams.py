"""Streaming totals and review deadlines, for any order of arrival, against plain Python."""

import datetime as dt
import json
import math
import os
import random
from collections import defaultdict

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute
from tradeflow.sources.bus import BUS_SCHEMA
from tradeflow.streaming import exact_windows as W
from tradeflow.streaming import router as S

START = dt.datetime(2026, 3, 2, 9, tzinfo=dt.timezone.utc)


def _events(n=240):
    """Made-up bus events: few trades with many deliveries that differ in trader, time, price and verdict."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        at = START + dt.timedelta(seconds=rng.randint(0, 900))
        trade = {"tradeId": rng.choice([None, *(f"T{k}" for k in range(60))]), "assetClass": "equities", "tradeCaptureSystem": "desk",
                 "symbol": rng.choice(["A", "B", "XYZ_CORP"]), "price": rng.choice([0.1, 7.3, 1e-3, 123456.78, 3e38, "NaN"]),
                 "quantity": rng.choice([1, 7, 2_000_000_000, 0]), "timestamp": at.strftime("%Y-%m-%dT%H:%M:%SZ"),
                 "traderId": rng.choice(["x", "y", None]), "exchange": "NYSE"}
        rows.append((i % 3, i, START + dt.timedelta(seconds=rng.randint(0, 50)), json.dumps(trade).encode()))
    return rows + rows[:5]


def _land(rows, folder, name):
    os.makedirs(folder, exist_ok=True)
    columns = list(zip(*rows))
    types = [pa.int32(), pa.int64(), pa.timestamp("us", "UTC"), pa.binary()]
    table = pa.table({c: pa.array(v, t) for c, v, t in zip(("partition_id", "sequence_number", "enqueued_time", "body"), columns, types)})
    pq.write_table(table, f"{folder}/{name}.parquet")


def _counted(rows):
    """First deliveries, parsed and judged; all rows without a trade id."""
    first, loose = {}, []
    for partition, sequence, at, body in rows:
        trade = brute.parse(body)
        row = ((at, partition, sequence), trade, brute.flag(trade))
        if trade["tradeId"] is None:
            loose.append(row)
        elif trade["tradeId"] not in first or row[0] < first[trade["tradeId"]][0]:
            first[trade["tradeId"]] = row
    return [*first.values(), *loose]


def _windows(rows):
    sums = defaultdict(lambda: [0, 0, 0.0])
    for _, t, illegal in _counted(rows):
        at = dt.datetime.strptime(t["timestamp"], "%Y-%m-%dT%H:%M:%SZ")
        if illegal and t["traderId"]:
            slide = at.replace(minute=at.minute // 5 * 5, second=0)
            for start in (slide, slide - dt.timedelta(minutes=5)):
                sums["trader_alerts", t["traderId"], start][0] += 1
        elif brute.route(t, illegal)[0] == "routed" and t["quantity"] > 0 and t["price"] > 0:
            total = sums["symbol_vwap", t["symbol"], at.replace(second=0)]
            total[0] += 1
            total[1] += t["quantity"]
            total[2] += t["price"] * t["quantity"]
    return {k: (v[0], v[1] or None, v[2] / v[1] if v[1] else None) for k, v in sums.items()}


def _totals(spark, base):
    rows = W.window_totals(spark.read.parquet(f"{base}/totals")).collect()
    for r in rows:
        assert r.window_end - r.window_start == dt.timedelta(minutes=10 if r.measure == "trader_alerts" else 1)
    return {(r.measure, r.window_key, r.window_start): (r.trades, r.volume, r.vwap) for r in rows}


def _same(got, want):
    assert got.keys() == want.keys()
    for key, (trades, volume, vwap) in want.items():
        assert got[key][:2] == (trades, volume)
        assert got[key][2] == vwap or math.isclose(got[key][2], vwap, rel_tol=1e-12), key


@pytest.mark.parametrize("seed", [1, 2])
def test_windows_follow_earlier_deliveries(spark, scratch, seed):
    rows = _events()
    random.Random(seed).shuffle(rows)
    landing = f"{scratch}/bus"

    def run():
        bus = spark.readStream.schema(BUS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        events = S.validated_rows(bus, keep=(*S.POSITION, "enqueued_time"))
        S.run_to_end(W.start_window_changes(events, f"{scratch}/changes", f"{scratch}/c1"))
        S.run_to_end(W.start_window_totals(spark, f"{scratch}/changes", f"{scratch}/totals", f"{scratch}/c2"))

    # Both queries stop and go on from their checkpoints between landings.
    for i, end in enumerate((60, 150, len(rows))):
        _land(rows[60 * i if i < 2 else 150:end], landing, f"bus-{i}")
        run()
        _same(_totals(spark, scratch), _windows(rows[:end]))


def test_trades_remembered_in_one_group():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def arrive(*rows):
        frame = pd.DataFrame(rows, columns=["trade", "at", "partition_id", "sequence_number", "share"])
        return sorted((r.share, r.sign) for changes in W._replace_shares((0,), iter([frame]), state) for r in changes.itertuples())

    state = State()
    assert arrive(("tA", 5, 0, 5, "a5"), ("tB", 5, 0, 6, "b5"), ("tA", 4, 0, 7, "a4"), ("p0:8", 9, 0, 8, "p")) == [("a4", 1), ("b5", 1), ("p", 1)]
    assert arrive(("tA", 4, 0, 9, "later"), ("tB", 3, 0, 1, None), ("tC", 1, 0, 2, None)) == [("b5", -1)]
    assert arrive(("tB", 2, 0, 3, "b2"), ("tC", 0, 0, 4, "c0"), ("tA", 1, 0, 0, "a4")) == [("b2", 1), ("c0", 1)]
