"""Bus events to typed trade rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.codec import (CORRUPT_COLUMN, TRADE_FIELDS, body_text, is_blank_body,
                                       parse_schema, quoted_infinity, raw_trade)

POSITION = ("partition_id", "sequence_number")


def decode_bodies(bus: DataFrame, keep=POSITION) -> DataFrame:
    """Each body as UTF-8 text, byte for byte, in ``body_text``."""
    return bus.select(*keep, body_text("body").alias("body_text"))


def parse_trades(bus: DataFrame, keep=POSITION, price_type: T.DataType = T.FloatType(),
                 keep_corrupt: bool = False, extra=()) -> DataFrame:
    """One typed trade row per bus row, repeats kept; nothing fails.

    The JSON text is parsed exactly once per row: the struct is expanded through
    a one-element ``inline``, so later filters on trade fields cannot be pushed
    below the parse and re-run it, and the string-infinity fix-up reads plain
    columns. ``extra`` names more derived columns to carry (``body_text`` and
    ``blank_body`` are known).
    """
    derived = {"body_text": body_text("body"), "blank_body": is_blank_body("body")}
    schema = parse_schema(price_type, keep_corrupt)
    nulls = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    text = body_text("body")
    staged = bus.select(*keep, *[derived[c].alias(c) for c in extra], F.col("body").alias("_body"),
                        F.inline(F.array(F.coalesce(raw_trade(text, price_type, keep_corrupt),
                                                    nulls))))
    bad = quoted_infinity(F.col("price"), body_text("_body"))
    fixes = {"price": F.when(bad, F.lit(None).cast(price_type)).otherwise(F.col("price"))}
    if keep_corrupt:
        fixes[CORRUPT_COLUMN] = F.when(bad | F.col(CORRUPT_COLUMN).isNotNull(), body_text("_body"))
    fields = [fixes[f.name].alias(f.name) if f.name in fixes else F.col(f.name)
              for f in schema.fields]
    return staged.select(*keep, *extra, *fields)


def drop_null_payloads(bus: DataFrame, keep=POSITION,
                       price_type: T.DataType = T.DoubleType()) -> DataFrame:
    """Parse, dropping only events whose body is null, empty or white space."""
    return parse_trades(bus.where(~is_blank_body("body")), keep, price_type)


def all_fields_null():
    """True when every one of the ten parsed fields is null."""
    cond = None
    for name in TRADE_FIELDS:
        c = F.col(name).isNull()
        cond = c if cond is None else cond & c
    return cond
