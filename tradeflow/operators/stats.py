"""Robust per-group statistics: exact quantiles, median and median absolute deviation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def median_mad(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``: ``median`` and ``mad`` of ``value`` (middle pair averaged); groups without a value are left out.

    Values are counted, in ranges about a thousandth wide and one by one. Only the ranges that hold a middle
    value are looked into, so no task holds all the values of a hot group.
    """
    def median(rows: DataFrame, column: str, name: str) -> DataFrame:
        # Close to linear near zero and logarithmic beyond, so any magnitude gives few ranges.
        place = F.rint(F.signum(column) * F.log1p(F.abs(column)) * 1000)
        middle = _values_at(rows, [key], column, place, {"low": "(_total + 1) div 2", "high": "_total div 2 + 1"})
        return middle.select(key, (F.col("low") * 0.5 + F.col("high") * 0.5).alias(name))

    med = median(df, value, "median")
    deviations = df.select(key, value).join(med, key).withColumn("_dev", F.abs(F.col(value) - F.col("median")))
    return med.join(median(deviations, "_dev", "mad"), key)


def discrete_quantiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int], width: int = 2**20) -> DataFrame:
    """Per group, the least ``value`` that at least a percentage of its values don't exceed, for each named percentage.

    ``value`` is a whole number; nulls are left out. Values are counted in ranges of ``width``
    first. Only those in the range that holds a quantile are then counted one by one. So no task sorts a group's
    rows, only its ranges or the at most ``width`` different values of one.
    """
    ranks = {name: f"(_total * {percent} + 99) div 100" for name, percent in percents.items()}
    return _values_at(df, keys, value, F.floor(F.col(value) / width), ranks)


def _values_at(df: DataFrame, keys: list[str], value: str, place: Column, ranks: dict[str, str]) -> DataFrame:
    """Per group, the value at each named rank, an expression over the group's size ``_total``.

    ``place`` numbers the ranges in which values are counted first; it never falls as the value grows.
    """
    single = (df.where(F.col(value).isNotNull()).withColumn("_range", place)
              .groupBy(*keys, "_range", value).agg(F.count("*").alias("_n")))
    ranges = single.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n"))
    total = F.sum("_n").over(Window.partitionBy(*keys))
    until = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range"))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.expr(rank).alias("rank")) for name, rank in ranks.items()])
    hits = (ranges.withColumns({"_total": total, "_until": until}).select("*", F.explode(wanted).alias("_w"))
            .where("_w.rank <= _until and _w.rank > _until - _n")
            .select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_range").alias("_hit"), F.col("_w.name").alias("_name"),
                    (F.col("_w.rank") - F.col("_until") + F.col("_n")).alias("_rank")))
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    reached = F.sum("_n").over(Window.partitionBy(*keys, "_name").orderBy(value))
    found = (single.join(hits, [*same, F.col("_range") == F.col("_hit")]).withColumn("_reached", reached)
             .where("_reached >= _rank"))
    return found.groupBy(*keys).agg(*[F.min(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in ranks])


def estimated_quantiles(df: DataFrame, key: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Per ``key``: ``n`` and an estimate of each named percentile of the positive numbers in ``value``.

    Values are counted in steps of one percent, so an estimate is at most about half a percent off, however
    the values are spread, and a group has a few thousand counts at most.
    """
    counts = df.groupBy(key, F.rint(F.log(value) * 100).alias("_step")).agg(F.count("*").alias("_rows"))
    ranked = counts.withColumns({"_until": F.sum("_rows").over(Window.partitionBy(key).orderBy("_step")),
                                 "_all": F.sum("_rows").over(Window.partitionBy(key))})
    estimates = [F.exp(F.min(F.when(F.col("_until") * 100 >= F.col("_all") * percent, F.col("_step"))) / 100).alias(name)
                 for name, percent in percents.items()]
    return ranked.groupBy(key).agg(F.sum("_rows").alias("n"), *estimates)
