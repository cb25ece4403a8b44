"""Rule sets per asset class and their checks as three-valued Columns.

A check is true when a trade breaks the rule, false when it keeps it and null
when the field it looks at is null. A verdict ORs the four checks the SQL way:
true if any check is true, else null if any is null, else false.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

CHECK_NAMES = ("low_price", "low_quantity", "restricted_symbol", "bad_exchange")


@dataclass(frozen=True)
class RuleSet:
    """Minimum price and quantity, denied symbols and allowed exchanges."""

    min_price: float
    min_quantity: int
    restricted_symbols: tuple[str, ...]
    allowed_exchanges: tuple[str, ...]


# The built-in rule catalog: asset class -> (min price, min quantity,
# restricted symbols, allowed exchanges). Classes match exactly.
BUILTIN_CATALOG: dict[str, RuleSet] = {
    "equities": RuleSet(1.0, 1, ("XYZ_CORP", "ILLEGAL_EQUITY"), ("NYSE", "NASDAQ", "LSE")),
    "fixed_income": RuleSet(10.0, 1000, ("ABC_BOND", "ILLEGAL_BOND"),
                            ("TREASURY_MARKET", "CORP_BONDS")),
    "commodities": RuleSet(0.1, 10, ("ILLEGAL_OIL", "ILLEGAL_GOLD"), ("COMEX", "NYMEX", "ICE")),
    "real_estate": RuleSet(1000.0, 1, ("ILLEGAL_PROPERTY", "FAKE_LAND"),
                           ("ZILLOW", "REDFIN", "REALTY_MLS")),
}


def rule_lookup(asset_class: str | None,
                catalog: dict[str, RuleSet] | None = None) -> RuleSet | None:
    """The rule set for an exact class name, or None."""
    catalog = BUILTIN_CATALOG if catalog is None else catalog
    return catalog.get(asset_class) if asset_class is not None else None


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rule_checks(rules: RuleSet, price: Column | str = "price",
                quantity: Column | str = "quantity", symbol: Column | str = "symbol",
                exchange: Column | str = "exchange") -> dict[str, Column]:
    """The four checks of one rule set as literal Column expressions.

    Price is compared as a double (a 32-bit price is widened first) and strictly,
    so the minimum itself is legal; Spark orders NaN above every number, so NaN
    is never below a minimum. An empty list never flags.
    """
    price_c, qty_c, sym_c, exch_c = map(_col, (price, quantity, symbol, exchange))
    low_price = price_c.cast("double") < F.lit(float(rules.min_price))
    low_quantity = qty_c < F.lit(int(rules.min_quantity))
    restricted = (sym_c.isin(*rules.restricted_symbols) if rules.restricted_symbols
                  else F.lit(False))
    bad_exchange = (~exch_c.isin(*rules.allowed_exchanges) if rules.allowed_exchanges
                    else F.lit(False))
    return dict(zip(CHECK_NAMES, (low_price, low_quantity, restricted, bad_exchange)))


def any_breach(checks) -> Column:
    """Three-valued OR of checks."""
    return reduce(or_, list(checks))


def breaks_rules(rules: RuleSet, **cols) -> Column:
    """One rule set's verdict for every row, whatever its class."""
    return any_breach(rule_checks(rules, **cols).values())


def dispatch(class_col: Column | str, per_class, otherwise: Column) -> Column:
    """``CASE class WHEN k THEN per_class[k] ... ELSE otherwise END``."""
    key = _col(class_col)
    expr = None
    for name, value in per_class.items():
        expr = (F.when(key == F.lit(name), value) if expr is None
                else expr.when(key == F.lit(name), value))
    return otherwise if expr is None else expr.otherwise(otherwise)


def illegal_flag(class_col: Column | str = "assetClass",
                 catalog: dict[str, RuleSet] | None = None, **cols) -> Column:
    """``is_illegal`` from the rule set of the row's exact class; false elsewhere.

    The catalog is compiled to a CASE expression of literals, which Catalyst
    folds and turns into hash-set lookups; no join or UDF is involved.
    """
    catalog = BUILTIN_CATALOG if catalog is None else catalog
    return dispatch(class_col, {name: breaks_rules(rs, **cols) for name, rs in catalog.items()},
                    F.lit(False))


def check_columns(class_col: Column | str = "assetClass",
                  catalog: dict[str, RuleSet] | None = None, **cols) -> dict[str, Column]:
    """Each check for the row's exact class, null for classes without rules."""
    catalog = BUILTIN_CATALOG if catalog is None else catalog
    per_check = {}
    for check in CHECK_NAMES:
        per_check[check] = dispatch(
            class_col, {name: rule_checks(rs, **cols)[check] for name, rs in catalog.items()},
            F.lit(None).cast("boolean"))
    return per_check


def table_checks(min_price: Column, min_quantity: Column, restricted: Column,
                 allowed: Column, price: Column | str = "price",
                 quantity: Column | str = "quantity", symbol: Column | str = "symbol",
                 exchange: Column | str = "exchange") -> dict[str, Column]:
    """The four checks with rule values taken from columns (a joined rule table)."""
    price_c, qty_c, sym_c, exch_c = map(_col, (price, quantity, symbol, exchange))
    return {
        "low_price": price_c.cast("double") < min_price.cast("double"),
        "low_quantity": qty_c < min_quantity,
        "restricted_symbol": F.when(F.size(restricted) == 0, F.lit(False))
                              .otherwise(F.array_contains(restricted, sym_c)),
        "bad_exchange": F.when(F.size(allowed) == 0, F.lit(False))
                         .otherwise(~F.array_contains(allowed, exch_c)),
    }
