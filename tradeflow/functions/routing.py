"""Route names and dispositions.

A route is a (database, collection) pair. Valid trades go to the route named by
their normalised asset class and capture system; illegal trades go to the
alert route; rows that cannot be judged or routed go to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALERT_ROUTE = ("alerts", "illegal_trades")
QUARANTINE_DB = "quarantine"
RESERVED_DATABASES = ("alerts", "quarantine")
DISPOSITIONS = ("alert", "routed", "undetermined", "unroutable")
DEFAULT_DATABASE = "default_database"
DEFAULT_COLLECTION = "default_collection"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c: Column | str) -> Column:
    """Each space becomes ``_``, then lower case; no trimming; null stays null."""
    return F.lower(F.translate(_col(c), " ", "_"))


def unroutable(class_name: Column, system_name: Column) -> Column:
    """Normalised keys that cannot name a data route."""
    return (F.coalesce(class_name, F.lit("")).isin("", *RESERVED_DATABASES)
            | (F.coalesce(system_name, F.lit("")) == ""))


def disposition(is_illegal: Column | str, class_name: Column, system_name: Column) -> Column:
    """One disposition per row: alert, undetermined, unroutable or routed."""
    flag = _col(is_illegal)
    return (F.when(flag, F.lit("alert"))
            .when(flag.isNull(), F.lit("undetermined"))
            .when(unroutable(class_name, system_name), F.lit("unroutable"))
            .otherwise(F.lit("routed")))


def route_db(disp: Column, class_name: Column) -> Column:
    return (F.when(disp == "routed", class_name)
            .when(disp == "alert", F.lit(ALERT_ROUTE[0]))
            .otherwise(F.lit(QUARANTINE_DB)))


def route_collection(disp: Column, system_name: Column) -> Column:
    return (F.when(disp == "routed", system_name)
            .when(disp == "alert", F.lit(ALERT_ROUTE[1]))
            .otherwise(disp))


def default_database(c: Column | str = "assetClass") -> Column:
    """Raw database name with a default for a missing class; no normalisation."""
    return F.coalesce(_col(c), F.lit(DEFAULT_DATABASE))


def default_collection(c: Column | str = "tradeCaptureSystem") -> Column:
    return F.coalesce(_col(c), F.lit(DEFAULT_COLLECTION))
