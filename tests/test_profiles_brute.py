"""Bus profiles and timestamp forms against row-by-row Python."""

import calendar
import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq

from tests import brute
from tradeflow.plans import quality


def _bodies(root):
    t = pq.read_table(f"{root}/bus_messages.parquet", columns=["body"])
    return t.column("body").to_pylist()


def _texts(root):
    return [None if b is None else b.decode("utf-8", "replace") for b in _bodies(root)]


def test_field_null_profile(spark, odd_dir):
    parsed = [brute.parse(b) for b in _bodies(odd_dir)]
    got = {r.field: (r.rows, r.null_rows) for r in
           quality.field_null_profile(spark, odd_dir).collect()}
    want = {f: (len(parsed), sum(1 for p in parsed if p[f] is None)) for f in brute.FIELDS}
    assert got == want


def _last_pairs(text):
    """Top-level (key, value) of the first JSON object, last value per key."""
    if text is None or text.strip() == "":
        return None
    i = len(text) - len(text.lstrip(" \t\r\n"))
    dec = json.JSONDecoder(object_pairs_hook=lambda pairs: pairs, parse_int=brute.Num,
                           parse_float=brute.Num)
    try:
        value, _ = dec.raw_decode(text, i)
    except ValueError:
        return None
    return value if isinstance(value, list) and text.lstrip()[0] == "{" else None


def test_field_type_errors(spark, odd_dir):
    want = Counter()
    for body in _bodies(odd_dir):
        text = None if body is None else body.decode("utf-8", "replace")
        pairs = _last_pairs(text)
        if pairs is None:
            continue
        present = dict(pairs)
        parsed = brute.parse(body)
        for f in brute.FIELDS:
            if present.get(f) is not None and parsed[f] is None:
                want[f] += 1
    got = {r.field: r.bad_rows for r in quality.field_type_errors(spark, odd_dir).collect()}
    assert got == {f: want.get(f, 0) for f in brute.FIELDS}


def test_unknown_json_keys(spark, odd_dir):
    want = Counter()
    for text in _texts(odd_dir):
        pairs = _last_pairs(text)
        if pairs is None:
            continue
        for k in {k for k, _ in pairs}:
            if k not in brute.FIELDS:
                want[k] += 1
    lower = {f.lower(): f for f in brute.FIELDS}
    got = {r.json_key: (r.rows, r.case_match) for r in
           quality.unknown_json_keys(spark, odd_dir).collect()}
    assert got == {k: (n, lower.get(k.lower())) for k, n in want.items()}


ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})")
SPACE = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})")
EPOCH = re.compile(r"\d{13}")
DAY = re.compile(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})")


def _instant(y, mo, d, h, mi, s, us=0, offset_min=0):
    try:
        t = dt.datetime(y, mo, d, h, mi, s, us)
    except ValueError:
        return None
    return t - dt.timedelta(minutes=offset_min)


def brute_time(text):
    if text is None:
        return None, None
    m = ISO.fullmatch(text)
    if m:
        frac = m.group(7)
        us = int((frac[1:] + "000000")[:6]) if frac else 0
        off = m.group(8)
        mins = 0 if off == "Z" else (1 if off[0] == "+" else -1) * (
            int(off[1:3]) * 60 + int(off[4:6]))
        t = _instant(*map(int, m.groups()[:6]), us, mins)
        return ("iso", t) if t else (None, None)
    m = SPACE.fullmatch(text)
    if m:
        t = _instant(*map(int, m.groups()))
        return ("iso_space", t) if t else (None, None)
    if EPOCH.fullmatch(text):
        return "epoch_ms", dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(text))
    m = DAY.fullmatch(text)
    if m:
        d, mo, y, h, mi = map(int, m.groups())
        t = _instant(y, mo, d, h, mi, 0)
        return ("day_month", t) if t else (None, None)
    return None, None


def test_trade_time_forms(spark, odd_dir):
    got = quality.normalize_trade_times(spark, odd_dir).collect()
    for r in got:
        form, instant = brute_time(r.timestamp)
        assert r.time_form == form, (r.timestamp, r.time_form, form)
        if instant is None:
            assert r.trade_time is None
        else:
            seconds = calendar.timegm(instant.timetuple()) + instant.microsecond / 1e6
            assert abs(r.trade_time.replace(tzinfo=dt.timezone.utc).timestamp() - seconds) < 1e-6 \
                or r.trade_time == instant, (r.timestamp, r.trade_time, instant)
