"""Decode bus bodies into typed trades and encode trades back into bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten trade fields, in schema order.
TRADE_FIELDS = ("tradeId", "assetClass", "tradeCaptureSystem", "symbol", "price",
                "quantity", "tradeType", "timestamp", "traderId", "exchange")

CORRUPT_COLUMN = "_corrupt_record"


def trade_schema(price_type: T.DataType = T.FloatType()) -> T.StructType:
    """The fixed trade schema; ``price`` is 32-bit by default, or a 64-bit double."""
    fields = []
    for name in TRADE_FIELDS:
        if name == "price":
            dtype = price_type
        elif name == "quantity":
            dtype = T.IntegerType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


TRADE_SCHEMA = trade_schema()
TRADE_SCHEMA_DOUBLE = trade_schema(T.DoubleType())


def body_text(body: Column | str = "body") -> Column:
    """The payload bytes as UTF-8 text, byte for byte."""
    return F.col(body).cast("string") if isinstance(body, str) else body.cast("string")


def is_blank_body(body: Column | str = "body") -> Column:
    """True when a body is null, empty or only white space."""
    text = body_text(body)
    return text.isNull() | text.rlike(r"^\s*$")


# A price sent as the text "Infinity" (or "INF") is a string, not a number; the
# JSON reader would read it as infinity, which the trade schema does not accept.
QUOTED_INFINITY = r'"price"\s*:\s*"[+-]?(Infinity|INF)"'


# A number sent in a text field counts as its literal text, which the JSON reader would write anew (1.50 as 1.5).
# Inside a string value the quotes of a field name are escaped, so none of these patterns matches there.
BARE_TEXT = (r'"(' + "|".join(f for f in TRADE_FIELDS if f not in ("price", "quantity"))
             + r')"(\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])')
# Of a repeated key the last value counts, even one that is no number; the JSON reader would keep the one before.
# Between the two keys there are whole strings and other text of the same object.
REPEATED_NUMBER = (r'"(price|quantity)"(?=\s*:[^{}"]*+(?:"(?!\1"\s*:)[^"\\]*+(?:\\.[^"\\]*+)*+"[^{}"]*+)*+"\1"\s*:)')


def plain_json(text: Column) -> Column:
    """Body text with bare numbers in text fields quoted and overruled prices and quantities renamed."""
    return F.regexp_replace(F.regexp_replace(text, BARE_TEXT, '"$1"$2"$3"'), REPEATED_NUMBER, '"-"')


def parse_options(keep_corrupt: bool = False) -> dict[str, str]:
    """Lenient JSON reading, optionally keeping the text of records that fail."""
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    if keep_corrupt:
        options["columnNameOfCorruptRecord"] = CORRUPT_COLUMN
    return options


def parse_schema(price_type: T.DataType = T.FloatType(), keep_corrupt: bool = False):
    """The trade schema, plus the corrupt-record column when it is kept."""
    schema = trade_schema(price_type)
    if keep_corrupt:
        schema = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    return schema


def raw_trade(text: Column, price_type: T.DataType = T.FloatType(),
              keep_corrupt: bool = False) -> Column:
    """``from_json`` of body text against the trade schema (see :func:`parse_trade`)."""
    return F.from_json(plain_json(text), parse_schema(price_type, keep_corrupt), parse_options(keep_corrupt))


def quoted_infinity(price: Column, text: Column) -> Column:
    """True when an infinite price came from a JSON string rather than a number."""
    return (F.abs(price) == F.lit(float("inf"))) & text.rlike(QUOTED_INFINITY)


def parse_trade(text: Column, price_type: T.DataType = T.FloatType(),
                keep_corrupt: bool = False) -> Column:
    """Parse body text into a trade struct, leniently.

    Key names match exactly and only the ten schema fields are read; a missing
    key or a JSON null is null; a repeated key keeps its last value; only the
    first JSON value in the text counts. A value of the wrong JSON type nulls
    that field only, except that price text ``NaN`` is NaN. Bodies that are
    null or blank give a null struct; malformed or non-object bodies give a
    struct of nulls. With ``keep_corrupt`` the struct also holds
    ``_corrupt_record``: the text of a body that did not parse cleanly.

    This form refers to the parsed struct more than once; on DataFrames prefer
    :func:`tradeflow.operators.parse.parse_trades`, which parses exactly once.
    """
    parsed = raw_trade(text, price_type, keep_corrupt)
    bad = quoted_infinity(parsed["price"], text)
    fixed = parsed.withField(
        "price", F.when(bad, F.lit(None).cast(price_type)).otherwise(parsed["price"]))
    if keep_corrupt:
        fixed = fixed.withField(CORRUPT_COLUMN,
                                F.when(bad | parsed[CORRUPT_COLUMN].isNotNull(), text))
    return F.when(parsed.isNotNull(), fixed)


def encode_trade(*cols: Column | str) -> Column:
    """Encode trade fields as one JSON object in UTF-8 bytes.

    Null fields are omitted, NaN is written as the text ``"NaN"`` and each
    float is written with the shortest digits that read back as the same
    32-bit value, so :func:`parse_trade` restores the fields exactly. An
    infinite price is written as the number ``1e39`` (or ``-1e39``), which
    reads back as infinity; the text ``"Infinity"`` would read back as null.
    """
    names = list(cols or TRADE_FIELDS)
    fields = [F.col(c) if isinstance(c, str) else c for c in names]
    plain = F.to_json(F.struct(*fields))
    if "price" not in names:
        return F.encode(plain, "UTF-8")
    price = F.col("price")
    overflow = F.when(price > 0, F.lit(1e39)).otherwise(F.lit(-1e39))
    widened = F.struct(*[overflow.alias("price") if n == "price" else f
                         for n, f in zip(names, fields)])
    text = F.when(F.abs(price) == F.lit(float("inf")), F.to_json(widened)).otherwise(plain)
    return F.encode(text, "UTF-8")
