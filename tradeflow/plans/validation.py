"""Jobs about the rule catalog and how trades fare against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.routing import normalize_name
from tradeflow.functions.rules import (BUILTIN_CATALOG, CHECK_NAMES, breaks_rules, dispatch,
                                       illegal_flag)
from tradeflow.operators import validate as V
from tradeflow.operators.route import assign_disposition
from tradeflow.plans.common import flagged, trades
from tradeflow.sources.tables import read_table

POS = ("partition_id", "sequence_number")


def rule_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Which built-in rule set each raw asset class on the bus finds, if any."""
    counts = trades(spark, root).groupBy("assetClass").agg(F.count(F.lit(1)).alias("rows"))
    cat = BUILTIN_CATALOG
    null_of = {"min_price": "double", "min_quantity": "int",
               "restricted_symbols": "array<string>", "allowed_exchanges": "array<string>"}
    values = {
        "min_price": {k: F.lit(float(v.min_price)) for k, v in cat.items()},
        "min_quantity": {k: F.lit(int(v.min_quantity)) for k, v in cat.items()},
        "restricted_symbols": {k: F.array(*[F.lit(s) for s in v.restricted_symbols])
                               for k, v in cat.items()},
        "allowed_exchanges": {k: F.array(*[F.lit(s) for s in v.allowed_exchanges])
                              for k, v in cat.items()},
    }
    return counts.select(
        "assetClass", "rows",
        F.coalesce(F.col("assetClass").isin(*cat.keys()), F.lit(False)).alias("has_rules"),
        *[dispatch("assetClass", values[c], F.lit(None).cast(null_of[c])).alias(c)
          for c in ("min_price", "min_quantity", "restricted_symbols", "allowed_exchanges")])


def rule_checks(spark: SparkSession, root: str) -> DataFrame:
    """The four checks of each trade's exact class, unknown outcomes kept as nulls."""
    return V.add_rule_checks(trades(spark, root)).select(*POS, "assetClass", *CHECK_NAMES)


def _validate_with(name: str):
    rules = BUILTIN_CATALOG[name]

    def job(spark: SparkSession, root: str) -> DataFrame:
        return trades(spark, root).select(*POS, breaks_rules(rules).alias("breaks_rules"))

    job.__name__ = f"validate_{name}"
    job.__doc__ = f"The {name.replace('_', ' ')} rule set applied to every bus trade."
    return job


validate_equities = _validate_with("equities")
validate_fixed_income = _validate_with("fixed_income")
validate_commodities = _validate_with("commodities")
validate_real_estate = _validate_with("real_estate")


def flag_with_rules_table(spark: SparkSession, root: str) -> DataFrame:
    """Flag trades with rules read from the ``asset_rules`` table."""
    out = V.flag_with_rule_table(trades(spark, root), read_table(spark, root, "asset_rules"))
    return out.select(*POS, "tradeId", "assetClass", "is_illegal")


def normalized_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Flag trades by the rules of their normalised class (opt-in)."""
    return V.flag_normalized(trades(spark, root)).select(
        *POS, "tradeId", "assetClass", "rule_class", "is_illegal")


def violation_counts_by_class(spark: SparkSession, root: str) -> DataFrame:
    """How often each check fires per built-in class, in one global aggregation."""
    checked = V.add_rule_checks(flagged(spark, root))
    aggs = []
    for name in BUILTIN_CATALOG:
        mine = F.col("assetClass") == F.lit(name)
        aggs.append(F.count(F.when(mine, 1)).alias(f"{name}__rows"))
        for check in CHECK_NAMES:
            aggs.append(F.count(F.when(mine & F.col(check), 1)).alias(f"{name}__{check}"))
        aggs.append(F.count(F.when(mine & F.col("is_illegal"), 1)).alias(f"{name}__illegal"))
        aggs.append(F.count(F.when(mine & F.col("is_illegal").isNull(), 1))
                    .alias(f"{name}__undetermined"))
    totals = checked.agg(*aggs)
    fields = ("rows", *CHECK_NAMES, "illegal", "undetermined")
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("assetClass"),
                 *[F.col(f"{name}__{f}").alias(f) for f in fields])
        for name in BUILTIN_CATALOG])))


def rule_bypass_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Class spellings that skip all checks yet route into a catalog class's database."""
    norm = normalize_name("assetClass")
    cat = list(BUILTIN_CATALOG)
    cand = trades(spark, root).where(~F.col("assetClass").isin(*cat) & norm.isin(*cat)) \
        .withColumn("routed_class", norm)
    would = illegal_flag("routed_class")
    return cand.groupBy("assetClass", "routed_class").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(would, 1)).alias("would_flag"))


def float_precision_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Trades whose verdict differs between a 32-bit and a 64-bit price."""
    t = trades(spark, root, price_type=T.DoubleType()).withColumn("price_double", F.col("price")) \
        .withColumn("price", F.col("price_double").cast("float"))
    out = (t.withColumn("is_illegal_float", illegal_flag())
           .withColumn("is_illegal_double", illegal_flag(price="price_double")))
    return (out.where(~F.col("is_illegal_float").eqNullSafe(F.col("is_illegal_double")))
            .select(*POS, "assetClass", F.col("price").alias("price_float"), "price_double",
                    "is_illegal_float", "is_illegal_double"))


def nan_price_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades priced NaN, which no minimum-price check catches."""
    return (assign_disposition(flagged(spark, root)).where(F.isnan("price"))
            .select(*POS, "tradeId", "assetClass", "is_illegal", "disposition"))


def exchange_allowlist_misses(spark: SparkSession, root: str) -> DataFrame:
    """Trades of rule-bearing classes on an exchange off the class's allowed list."""
    checked = V.add_rule_checks(trades(spark, root)).where(
        F.col("assetClass").isin(*BUILTIN_CATALOG)
        & (F.col("bad_exchange") | F.col("bad_exchange").isNull()))
    return checked.groupBy("assetClass", "exchange").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("bad_exchange").isNull()).alias("unknown"))


def restricted_symbol_hits(spark: SparkSession, root: str) -> DataFrame:
    """Trades on a restricted symbol of their class, with the traders involved."""
    hits = V.add_rule_checks(trades(spark, root)).where(F.col("restricted_symbol"))
    return hits.groupBy("assetClass", "symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("traderId").alias("traders"))


def _builtin_table(spark: SparkSession) -> DataFrame:
    rows = [(k, float(v.min_price), int(v.min_quantity), list(v.restricted_symbols),
             list(v.allowed_exchanges)) for k, v in BUILTIN_CATALOG.items()]
    return spark.createDataFrame(rows, "assetClass string, min_price double, min_quantity int, "
                                       "restricted_symbols array<string>, "
                                       "allowed_exchanges array<string>")


def rule_catalog_drift(spark: SparkSession, root: str) -> DataFrame:
    """The rule table compared with the built-in catalog, class by class."""
    table = read_table(spark, root, "asset_rules").select(
        "assetClass", *[F.col(c).alias(f"t_{c}") for c in
                        ("min_price", "min_quantity", "restricted_symbols", "allowed_exchanges")])
    builtin = _builtin_table(spark).select(
        "assetClass", *[F.col(c).alias(f"b_{c}") for c in
                        ("min_price", "min_quantity", "restricted_symbols", "allowed_exchanges")])
    j = table.join(builtin, "assetClass", "full_outer")

    def as_set(c):
        return F.array_sort(F.array_distinct(F.col(c)))

    differs = {
        "min_price": ~F.col("t_min_price").cast("double").eqNullSafe(F.col("b_min_price")),
        "min_quantity": ~F.col("t_min_quantity").cast("int").eqNullSafe(F.col("b_min_quantity")),
        "restricted_symbols": ~as_set("t_restricted_symbols").eqNullSafe(
            as_set("b_restricted_symbols")),
        "allowed_exchanges": ~as_set("t_allowed_exchanges").eqNullSafe(
            as_set("b_allowed_exchanges")),
    }
    changed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in differs.items()]),
                       lambda x: x.isNotNull())
    in_table = F.col("t_min_price").isNotNull() | F.col("t_min_quantity").isNotNull()
    in_builtin = F.col("b_min_price").isNotNull()
    status = (F.when(~in_builtin, F.lit("table_only")).when(~in_table, F.lit("builtin_only"))
              .when(F.size(changed) == 0, F.lit("same")).otherwise(F.lit("differs")))
    return j.select("assetClass", status.alias("status"),
                    F.when(status == "differs", changed)
                    .otherwise(F.array().cast("array<string>")).alias("changed"))


# Oracle SQL (DuckDB dialect) over a view named ``asset_rules``.
RULE_CATALOG_DRIFT_SQL = """
WITH builtin AS (
  SELECT * FROM (VALUES
    ('equities', 1.0, 1, ['XYZ_CORP', 'ILLEGAL_EQUITY'], ['NYSE', 'NASDAQ', 'LSE']),
    ('fixed_income', 10.0, 1000, ['ABC_BOND', 'ILLEGAL_BOND'], ['TREASURY_MARKET', 'CORP_BONDS']),
    ('commodities', 0.1, 10, ['ILLEGAL_OIL', 'ILLEGAL_GOLD'], ['COMEX', 'NYMEX', 'ICE']),
    ('real_estate', 1000.0, 1, ['ILLEGAL_PROPERTY', 'FAKE_LAND'], ['ZILLOW', 'REDFIN', 'REALTY_MLS'])
  ) AS b(assetClass, min_price, min_quantity, restricted_symbols, allowed_exchanges)),
j AS (
  SELECT coalesce(t.assetClass, b.assetClass) AS assetClass, t.assetClass IS NOT NULL AS in_t,
         b.assetClass IS NOT NULL AS in_b,
         list_filter([
           CASE WHEN t.min_price IS DISTINCT FROM b.min_price THEN 'min_price' END,
           CASE WHEN t.min_quantity IS DISTINCT FROM b.min_quantity THEN 'min_quantity' END,
           CASE WHEN list_sort(list_distinct(t.restricted_symbols))
                     IS DISTINCT FROM list_sort(list_distinct(b.restricted_symbols))
                THEN 'restricted_symbols' END,
           CASE WHEN list_sort(list_distinct(t.allowed_exchanges))
                     IS DISTINCT FROM list_sort(list_distinct(b.allowed_exchanges))
                THEN 'allowed_exchanges' END], lambda x: x IS NOT NULL) AS diffs
  FROM asset_rules t FULL OUTER JOIN builtin b ON t.assetClass = b.assetClass)
SELECT assetClass,
       CASE WHEN NOT in_b THEN 'table_only' WHEN NOT in_t THEN 'builtin_only'
            WHEN len(diffs) = 0 THEN 'same' ELSE 'differs' END AS status,
       CASE WHEN in_t AND in_b AND len(diffs) > 0 THEN diffs ELSE []::VARCHAR[] END AS changed
FROM j
"""


def exchange_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Alerts raised only because an allowed exchange came in another case or padded.

    Over trades of rule-bearing classes whose exchange check fires, keeps those
    whose exchange, trimmed and upper-cased, is on the class's allowed list:
    a producer-side spelling issue rather than a venue breach. One row per
    (class, raw exchange) with the canonical name, the rows, and how many of
    those would be legal with the canonical spelling.
    """
    t = V.add_rule_checks(trades(spark, root)).where(
        F.col("assetClass").isin(*BUILTIN_CATALOG) & F.col("bad_exchange"))
    canon = F.upper(F.trim(F.col("exchange")))
    allowed = dispatch("assetClass", {k: F.array(*[F.lit(e) for e in v.allowed_exchanges])
                                      for k, v in BUILTIN_CATALOG.items()},
                       F.array().cast("array<string>"))
    variants = t.where(F.array_contains(allowed, canon)).withColumn("canonical", canon)
    fixed = illegal_flag(exchange="canonical")
    return variants.groupBy("assetClass", "exchange", "canonical").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(fixed == F.lit(False), 1)).alias("legal_when_canonical"))
