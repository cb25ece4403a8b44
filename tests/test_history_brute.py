"""Version history, reversed trades and commit delays against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from tradeflow.functions.codec import TRADE_FIELDS
from tradeflow.operators.stats import discrete_quantiles

START = dt.datetime(2026, 3, 2, 9)


def _same(value):
    return "nan" if isinstance(value, float) and math.isnan(value) else value


def _versions(events):
    """``events``: (enqueued_time, partition, sequence, fields by name), once for each position."""
    by_trade, out = defaultdict(list), []
    for event in events:
        if event[3]["tradeId"] is not None:
            by_trade[event[3]["tradeId"]].append(event)
    for trade, rows in by_trade.items():
        runs = []
        for at, _, _, fields in sorted(rows, key=lambda r: r[:3]):
            content = tuple(_same(fields[f]) for f in TRADE_FIELDS[1:])
            if runs and runs[-1][1] == content:
                runs[-1][2] += 1
            else:
                runs.append([at, content, 1])
        for i, (at, content, n) in enumerate(runs):
            changed = [f for f, a, b in zip(TRADE_FIELDS[1:], content, runs[i - 1][1]) if a != b] if i else []
            out.append((trade, i + 1, at, runs[i + 1][0] if i + 1 < len(runs) else None, n, tuple(changed), *content))
    return sorted(out, key=lambda r: r[:2])


def _got(rows):
    return sorted(((r.tradeId, r.version, r.valid_from, r.valid_to, r.deliveries, tuple(r.changed),
                    *(_same(r[f]) for f in TRADE_FIELDS[1:])) for r in rows), key=lambda r: r[:2])


def test_discrete_quantiles(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, rng.randint(-50, 50), 7])) for _ in range(500)] + [("none", None)]
    got = discrete_quantiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", {"low": 1, "mid": 50, "top": 100}, width=8).collect()
    assert {r.g for r in got} == {"a", "b", None}
    for r in got:
        own = sorted(v for g, v in rows if g == r.g and v is not None)
        assert (r.low, r.mid, r.top) == tuple(own[-(-len(own) * p // 100) - 1] for p in (1, 50, 100))
