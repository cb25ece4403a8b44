"""Plan shape of the flagship and brute-force restart points."""

from collections import defaultdict

import pyarrow.parquet as pq
from tradeflow.plans import routing
from tradeflow.streaming.exact_windows import deliveries
from tradeflow.streaming.router import validated_rows


def _plan(spark, df, name):
    df.createOrReplaceTempView(name)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").collect()[0][0]


def test_flagship_parses_once_without_shuffle_or_python(spark, sf001):
    bus = spark.read.parquet(f"{sf001}/bus_messages.parquet")
    plan = _plan(spark, validated_rows(bus), "flagship_rows")
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "ReadSchema: struct<partition_id:int,sequence_number:bigint,body:binary>" in plan


def test_resume_processes_exactly_the_uncommitted_rows(spark, odd_dir):
    commits = pq.read_table(f"{odd_dir}/consumer_commits.parquet").to_pylist()
    bus = pq.read_table(f"{odd_dir}/bus_messages.parquet",
                        columns=["partition_id", "sequence_number"]).to_pylist()
    resume = defaultdict(lambda: None)
    for c in commits:
        if c["consumer_group"] == "validated-router":
            p = c["partition_id"]
            resume[p] = max(resume[p], c["end_sequence_number"]) if resume[p] is not None \
                else c["end_sequence_number"]
    want = sorted((r["partition_id"], r["sequence_number"]) for r in bus
                  if resume[r["partition_id"]] is None
                  or r["sequence_number"] > resume[r["partition_id"]])
    got = sorted((r.partition_id, r.sequence_number)
                 for r in routing.resume_after_stop(spark, odd_dir).collect())
    assert got == want


def test_results_do_not_depend_on_the_session_time_zone(spark, odd_dir):
    from pyspark.sql import functions as F

    from tradeflow.plans import quality

    def fingerprint():
        t = quality.normalize_trade_times(spark, odd_dir)
        d = routing.daily_alert_rate_by_class(spark, odd_dir)
        h = quality.hourly_volume_by_partition(spark, odd_dir)
        return (
            t.agg(F.bit_xor(F.xxhash64("partition_id", "sequence_number", "time_form",
                                       F.unix_micros("trade_time")))).first()[0],
            d.agg(F.bit_xor(F.xxhash64(F.col("day").cast("string"), "assetClass", "rows")))
            .first()[0],
            h.agg(F.bit_xor(F.xxhash64("partition_id", F.unix_micros("hour"), "rows")))
            .first()[0])

    before = spark.conf.get("spark.sql.session.timeZone")
    utc = fingerprint()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert fingerprint() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
