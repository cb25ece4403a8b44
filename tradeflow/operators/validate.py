"""Flag trades that break their asset class's rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.routing import normalize_name
from tradeflow.functions.rules import (BUILTIN_CATALOG, CHECK_NAMES, RuleSet, any_breach,
                                       check_columns, illegal_flag, table_checks)

# A rule table is configuration: a handful of classes. It is broadcast to every
# task only after its size has been checked against this bound.
MAX_BROADCAST_RULE_ROWS = 100_000


def flag_illegal(trades: DataFrame, catalog: dict[str, RuleSet] | None = None,
                 class_col: str = "assetClass", price_col: str = "price") -> DataFrame:
    """Add ``is_illegal`` from the rule set of each row's exact class (false elsewhere)."""
    return trades.withColumn("is_illegal", illegal_flag(class_col, catalog, price=price_col))


def add_rule_checks(trades: DataFrame, catalog: dict[str, RuleSet] | None = None,
                    class_col: str = "assetClass") -> DataFrame:
    """Add the four checks of the row's exact class (all null without rules)."""
    checks = check_columns(class_col, catalog)
    return trades.select("*", *[checks[name].alias(name) for name in CHECK_NAMES])


def flag_normalized(trades: DataFrame, catalog: dict[str, RuleSet] | None = None) -> DataFrame:
    """Opt-in dispatch on the normalised class: ``rule_class`` and ``is_illegal``.

    ``Fixed Income`` finds the ``fixed_income`` rules here; ``' equities'`` does
    not, since normalising keeps the leading space as ``_``.
    """
    catalog = BUILTIN_CATALOG if catalog is None else catalog
    norm = normalize_name("assetClass")
    rule_class = F.when(norm.isin(*catalog.keys()), norm)
    return (trades.withColumn("rule_class", rule_class)
            .withColumn("is_illegal", illegal_flag("rule_class", catalog)))


def flag_with_rule_table(trades: DataFrame, rules: DataFrame,
                         class_col: str = "assetClass") -> DataFrame:
    """Flag trades with rules from a table keyed by exact asset class.

    The table is left-joined on the class; a class with no row is legal. The
    rule table is broadcast when its checked row count is small, so the hot
    classes never meet in one shuffle partition; otherwise it is a plain join
    and adaptive execution splits skewed partitions.
    """
    r = rules.select(F.col("assetClass").alias("_rule_class"),
                     F.col("min_price").alias("_min_price"),
                     F.col("min_quantity").alias("_min_quantity"),
                     F.col("restricted_symbols").alias("_restricted"),
                     F.col("allowed_exchanges").alias("_allowed"))
    if r.count() <= MAX_BROADCAST_RULE_ROWS:
        r = F.broadcast(r)
    joined = trades.join(r, trades[class_col] == r["_rule_class"], "left")
    checks = table_checks(F.col("_min_price"), F.col("_min_quantity"), F.col("_restricted"),
                          F.col("_allowed"))
    flag = F.when(F.col("_rule_class").isNotNull(), any_breach(checks.values())) \
        .otherwise(F.lit(False))
    return joined.withColumn("is_illegal", flag).drop(
        "_rule_class", "_min_price", "_min_quantity", "_restricted", "_allowed")
