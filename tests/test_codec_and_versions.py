"""Round trips of the codec, and version picks against plain Python."""

import math
import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests import brute
from tradeflow.functions.codec import CORRUPT_COLUMN, TRADE_FIELDS, body_text
from tradeflow.operators.parse import parse_trades
from tradeflow.plans import parsing, quality, sinks
from tradeflow.sources.bus import BUS_SCHEMA


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v
                 for v in (row[f] for f in TRADE_FIELDS))


def test_encode_then_parse_gives_the_same_fields(spark, odd_dir):
    original = parsing.parse_trades(spark, odd_dir)
    encoded = parsing.encode_trades(spark, odd_dir)
    again = parse_trades(encoded)
    a = {(r.partition_id, r.sequence_number, _key(r)) for r in original.collect()}
    b = {(r.partition_id, r.sequence_number, _key(r)) for r in again.collect()}
    assert a == b


def test_encoded_bodies_hold_only_trade_fields(spark, odd_dir):
    keys = parsing.encode_trades(spark, odd_dir).select(
        F.explode(F.json_object_keys(body_text("body"))).alias("k")).distinct().collect()
    assert {r.k for r in keys} <= set(TRADE_FIELDS)


def test_desk_trades_publish_round_trip(spark, odd_dir):
    desk = spark.read.parquet(f"{odd_dir}/desk_trades.parquet")
    msgs = sinks.publish_desk_trades(spark, odd_dir)
    assert msgs.count() == desk.count()
    back = parse_trades(msgs, keep=("captured_at", "partition_key"))
    a = Counter((str(r.captured_at), _key(r)) for r in desk.collect())
    b = Counter((str(r.captured_at), _key(r)) for r in back.collect())
    assert a == b
    assert back.where(~F.col("partition_key").eqNullSafe(F.col("symbol"))).count() == 0


def test_decode_is_byte_for_byte(spark, odd_dir):
    table = pq.read_table(f"{odd_dir}/bus_messages.parquet", columns=["body"])
    want = sorted((b.decode("utf-8") if b is not None else "\x00null")
                  for b in table.column("body").to_pylist())
    got = sorted(r.body_text if r.body_text is not None else "\x00null"
                 for r in parsing.decode_bodies(spark, odd_dir).collect())
    assert got == want


def test_latest_version_matches_python(spark, odd_dir):
    rows = quality.latest_trade_version(spark, odd_dir).collect()
    parsed = parsing.parse_trades(spark, odd_dir)
    bus = spark.read.parquet(f"{odd_dir}/bus_messages.parquet")
    full = parse_trades(bus, keep=("partition_id", "sequence_number", "enqueued_time")).collect()
    best = {}
    for r in full:
        if r.tradeId is None:
            continue
        k = (r.enqueued_time, r.partition_id, r.sequence_number)
        if r.tradeId not in best or k > best[r.tradeId][0]:
            best[r.tradeId] = (k, r)
    assert len(rows) == len(best)
    for r in rows:
        k, want = best[r.tradeId]
        assert (r.enqueued_time, r.partition_id, r.sequence_number) == k
        assert _key(r) == _key(want)
    assert parsed.count() == bus.count()


def test_conflicting_versions_match_python(spark, odd_dir):
    bus = spark.read.parquet(f"{odd_dir}/bus_messages.parquet")
    full = parse_trades(bus, keep=("partition_id", "sequence_number")).collect()
    versions, positions = {}, {}
    for r in full:
        if r.tradeId is not None:
            versions.setdefault(r.tradeId, set()).add(_key(r))
            positions.setdefault(r.tradeId, set()).add((r.partition_id, r.sequence_number))
    want = {t: (len(v), len(positions[t])) for t, v in versions.items() if len(v) >= 2}
    got = {r.tradeId: (r.versions, r.positions)
           for r in quality.conflicting_trade_versions(spark, odd_dir).collect()}
    assert got == want


def test_compact_store_keeps_one_per_content_group(spark, sf001):
    store = spark.read.parquet(f"{sf001}/route_store.parquet")
    compact = quality.compact_route_store(spark, sf001)
    dups = quality.store_duplicates(spark, sf001).collect()
    assert compact.count() == store.count() - sum(r.copies - 1 for r in dups)
    kept = {r.doc_id for r in compact.select("doc_id").collect()}
    assert all(r.keep_doc_id in kept for r in dups)


def test_review_backlog_matches_python(spark, odd_dir):
    from tradeflow.plans import analytics
    reviews = spark.read.parquet(f"{odd_dir}/alert_reviews.parquet").collect()
    alerted = {r.tradeId: r for r in analytics.current_trades(spark, odd_dir)
               .where("is_illegal").collect()}
    done = {r.tradeId for r in reviews if r.tradeId is not None and r.outcome is not None}
    pending = {}
    for r in reviews:
        if r.tradeId is not None and r.outcome is None:
            pending.setdefault(r.tradeId, set()).add(r.review_id)
    want = {t: len(pending.get(t, ())) for t in alerted if t not in done}
    got = {r.tradeId: r.pending_reviews for r in analytics.review_backlog(spark, odd_dir).collect()}
    assert got == want


def test_upsert_route_changes_balance(spark, sf001):
    from tradeflow.plans import analytics
    rows = analytics.upsert_route_changes(spark, sf001).collect()
    store = spark.read.parquet(f"{sf001}/route_store.parquet").count()
    merged = analytics.upsert_routed_trades(spark, sf001).count()
    assert sum(r.docs_before for r in rows) == store
    assert sum(r.docs_after for r in rows) == merged
    for r in rows:
        assert r.docs_after == r.docs_before + r.added - r.removed


def _made_up_bodies():
    """Bodies with repeated keys, numbers as text, and field names inside other values."""
    rng = random.Random(3)
    texts = ['"a"', '"say \\"symbol\\": 5, {"', "null", "1.50", "1e5", "-0", "123456789012345678901234567890", '"NaN"']
    numbers = ["5", "1.5", '"7"', "null", '"NaN"', "0.1e1", "99999999999", "-3"]
    bodies = []
    for _ in range(400):
        pairs = []
        for _ in range(rng.randint(0, 7)):
            field = rng.choice([*TRADE_FIELDS, "price", "quantity", "quantity", "note"])
            pairs.append(f'"{field}"{rng.choice(["", " "])}:{rng.choice(["", " "])}{rng.choice(numbers if field in ("price", "quantity") else texts)}')
        body = "{" + ", ".join(pairs) + rng.choice(["}", "\n}", '}{"price":3,"quantity":4}', "", '} "symbol": 7'])
        bodies.append(body.encode())
    extra = ", ".join(f'"k{i}": "{{\\u00e9"' for i in range(5000))
    bodies.append(f'{{"price": 1, {extra}, "price": "x", "symbol": 1.50}}'.encode())
    return [*bodies, b"{'tradeId':'a','symbol':'S'}", b'{"price": 01}', b'{"symbol": 01}', b'[{"symbol": 5}]', b"", None]


def test_repeated_keys_and_literal_numbers(spark, scratch):
    bodies = _made_up_bodies()
    bus = spark.createDataFrame([(0, i, None, None, None, None, b) for i, b in enumerate(bodies)], BUS_SCHEMA)
    for price_type, double in ((T.FloatType(), False), (T.DoubleType(), True)):
        for row in parse_trades(bus, price_type=price_type, keep_corrupt=True).collect():
            want = brute.parse(bodies[row.sequence_number], double)
            assert _key(row) == tuple("nan" if want[f] != want[f] else want[f] for f in TRADE_FIELDS), bodies[row.sequence_number]
            assert row[CORRUPT_COLUMN] in (None, (bodies[row.sequence_number] or b"").decode())
    bus.write.parquet(f"{scratch}/bus_messages.parquet")
    lost = dict.fromkeys(TRADE_FIELDS, 0)
    for body in bodies:
        sent, got = brute.first_object((body or b"").decode()) or {}, brute.parse(body)
        for field in TRADE_FIELDS:
            lost[field] += sent.get(field) is not None and got[field] is None
    assert {r.field: r.bad_rows for r in quality.field_type_errors(spark, scratch).collect()} == lost
