"""Plain-Python statements of the parse, rule and route semantics, row by row.

Tests compare the Spark jobs with these on small and real inputs.
"""

from __future__ import annotations

import json
import math

import numpy as np

FIELDS = ("tradeId", "assetClass", "tradeCaptureSystem", "symbol", "price", "quantity",
          "tradeType", "timestamp", "traderId", "exchange")
TEXT_FIELDS = [f for f in FIELDS if f not in ("price", "quantity")]

CATALOG = {
    "equities": (1.0, 1, ("XYZ_CORP", "ILLEGAL_EQUITY"), ("NYSE", "NASDAQ", "LSE")),
    "fixed_income": (10.0, 1000, ("ABC_BOND", "ILLEGAL_BOND"), ("TREASURY_MARKET", "CORP_BONDS")),
    "commodities": (0.1, 10, ("ILLEGAL_OIL", "ILLEGAL_GOLD"), ("COMEX", "NYMEX", "ICE")),
    "real_estate": (1000.0, 1, ("ILLEGAL_PROPERTY", "FAKE_LAND"), ("ZILLOW", "REDFIN", "REALTY_MLS")),
}


class Num(str):
    """The literal text of a JSON number."""


_decoder = json.JSONDecoder(parse_int=Num, parse_float=Num, parse_constant=lambda s: None)


def first_object(text):
    if text is None or text.strip() == "":
        return None
    i = len(text) - len(text.lstrip(" \t\r\n"))
    try:
        value, _ = _decoder.raw_decode(text, i)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse(body: bytes | None, double: bool = False) -> dict:
    text = None if body is None else body.decode("utf-8", "replace")
    obj = first_object(text) or {}
    out = {}
    for f in TEXT_FIELDS:
        v = obj.get(f)
        out[f] = v if isinstance(v, str) else None
    p = obj.get("price")
    if isinstance(p, Num):
        out["price"] = float(p) if double else float(np.float32(p))
    elif p == "NaN":
        out["price"] = math.nan
    else:
        out["price"] = None
    q = obj.get("quantity")
    if isinstance(q, Num) and all(c in "-0123456789" for c in q) and -2**31 <= int(q) < 2**31:
        out["quantity"] = int(q)
    else:
        out["quantity"] = None
    return out


def checks(t: dict, rules) -> list:
    min_price, min_qty, restricted, allowed = rules
    p, q, s, e = t["price"], t["quantity"], t["symbol"], t["exchange"]
    return [None if p is None else (not math.isnan(p) and p < min_price),
            None if q is None else q < min_qty,
            None if s is None else s in restricted,
            None if e is None else e not in allowed]


def or3(values) -> bool | None:
    if any(v is True for v in values):
        return True
    if any(v is None for v in values):
        return None
    return False


def flag(t: dict, cls_key: str = "assetClass") -> bool | None:
    rules = CATALOG.get(t[cls_key]) if t[cls_key] is not None else None
    if rules is None:
        return False
    return or3(checks(t, rules))


def norm(x):
    return None if x is None else x.replace(" ", "_").lower()


def route(t: dict, illegal) -> tuple[str, str, str]:
    if illegal is True:
        return "alert", "alerts", "illegal_trades"
    if illegal is None:
        return "undetermined", "quarantine", "undetermined"
    c, s = norm(t["assetClass"]), norm(t["tradeCaptureSystem"])
    if c in (None, "", "alerts", "quarantine") or s in (None, ""):
        return "unroutable", "quarantine", "unroutable"
    return "routed", c, s
