"""Medians and quantiles by group against plain Python."""

import math
import random
import statistics

from tradeflow.operators.stats import estimated_quantiles, median_mad


def _groups():
    rng = random.Random(5)
    groups = {f"g{i}": [rng.choice([1, -1]) * rng.lognormvariate(0, 4) for _ in range(n)] for i, n in enumerate((1, 2, 3, 200, 501))}
    groups["ties"] = [2.5] * 30 + [7.0] * 30
    groups["close"] = [100 + i / 1e6 for i in range(99)]
    groups["zero"] = [0.0, -0.0, 0.0, 1e-12]
    return groups


def test_median_and_deviation(spark):
    groups = _groups()
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]] + [("empty", None)]
    got = {r.g: (r["median"], r["mad"]) for r in median_mad(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        median = statistics.median(values)
        assert math.isclose(got[key][0], median, rel_tol=1e-12, abs_tol=1e-300)
        assert math.isclose(got[key][1], statistics.median(abs(v - median) for v in values), rel_tol=1e-9, abs_tol=1e-300)


def test_estimates_hold_for_heavy_tails(spark):
    rng = random.Random(7)
    groups = {"a": [rng.paretovariate(0.3) for _ in range(4000)], "b": [rng.lognormvariate(0, 9) for _ in range(101)], "c": [3.0]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "g string, v double")
    for r in estimated_quantiles(rows, "g", "v", {"mid": 50, "high": 99}).collect():
        values = sorted(groups[r.g])
        assert r.n == len(values)
        for got, percent in ((r.mid, 50), (r.high, 99)):
            exact = values[-(-len(values) * percent // 100) - 1]
            assert abs(got - exact) <= 0.006 * exact
