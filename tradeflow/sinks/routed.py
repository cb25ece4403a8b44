"""Routed destinations as one partitioned dataset.

A destination is a ``(route_db, route_collection)`` pair; on files it is the
partition folder ``route_db=<db>/route_collection=<collection>`` of one
dataset, so any number of routes is written in one pass and a reader of one
route prunes the rest. Route names come from the data, so they are read back
with a fixed schema that keeps them as text (``007`` stays ``007``; slashes,
tabs and non-ASCII letters are escaped in paths and restored on read).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.routing import ALERT_ROUTE
from tradeflow.sinks.paths import read_or_empty

ROUTE_COLUMNS = ("route_db", "route_collection")


#: Characters that take three bytes in a folder name.
_ESCAPED = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
#: Both names of a route of which one is too long for a folder; null for all others.
LONG_ROUTE = "long_route"


def _folder(name: Column, column: str) -> tuple[Column, Column]:
    """Whether a route name is too long for a folder (255 bytes), and the name to use there."""
    size = F.octet_length(name) + 2 * F.regexp_count(name, F.lit(_ESCAPED)) + len(column) + 1
    long = F.coalesce(size > 255, F.lit(False))
    return long, F.when(long, F.concat(F.lit("sha256-"), F.sha2(name, 256))).otherwise(name)


def with_route_folders(df: DataFrame) -> DataFrame:
    """Give routes names that fit a folder; names too long become digests and stay in a column."""
    (long_db, db), (long_collection, collection) = (_folder(F.col(c), c) for c in ROUTE_COLUMNS)
    return df.withColumns({LONG_ROUTE: F.when(long_db | long_collection, F.array(*ROUTE_COLUMNS)),
                           "route_db": db, "route_collection": collection})


def rebalance_by_route(df: DataFrame, extra=()) -> DataFrame:
    """Group rows by destination before a partitioned write, evenly.

    Without it every task writes a file into every route it holds, which at
    scale means tasks x routes small files. The ``REBALANCE`` hint shuffles by
    route and lets adaptive execution split a hot route over several tasks and
    merge small ones, so files stay few and similar in size.
    """
    return df.hint("rebalance", *ROUTE_COLUMNS, *extra)


def write_routed(df: DataFrame, path: str, mode: str = "append",
                 extra_partitions=(), rebalance: bool = True) -> None:
    """Write rows to the destinations named by their route columns, in one pass.

    Only destinations with rows are created. ``extra_partitions`` adds deeper
    partition columns (for example a micro-batch id for replay-safe writes).
    """
    df = with_route_folders(df)
    out = rebalance_by_route(df, extra_partitions) if rebalance else df
    out.write.mode(mode).partitionBy(*ROUTE_COLUMNS, *extra_partitions).parquet(path)


def append_to_route(df: DataFrame, path: str, database: str, collection: str) -> None:
    """Append a batch to one named destination; appending twice doubles the rows."""
    routed = df.withColumn("route_db", F.lit(database)).withColumn("route_collection",
                                                                  F.lit(collection))
    write_routed(routed, path, mode="append")


def write_alerts(flagged: DataFrame, path: str) -> None:
    """Write illegal trades of every class to the alert destination only.

    An input without illegal rows creates no alert partition.
    """
    alerts = flagged.where(F.col("is_illegal")) \
        .withColumn("route_db", F.lit(ALERT_ROUTE[0])) \
        .withColumn("route_collection", F.lit(ALERT_ROUTE[1]))
    write_routed(alerts, path, mode="append")


def routed_schema(row_schema: T.StructType, extra_partitions=()) -> T.StructType:
    """The read-back schema: row columns plus route (and extra) columns as text."""
    fields = [f for f in row_schema.fields if f.name not in ROUTE_COLUMNS]
    fields += [T.StructField(c, T.StringType()) for c in ROUTE_COLUMNS]
    fields += [T.StructField(c, T.LongType()) for c in extra_partitions]
    return T.StructType(fields)


def read_routed(spark: SparkSession, path: str, schema: T.StructType,
                database: str | None = None, collection: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read destinations back with a fixed schema; optional route filters prune folders."""
    fields = [f for f in schema.fields if f.name != LONG_ROUTE]
    df = read_or_empty(spark, path, T.StructType([*fields, T.StructField(LONG_ROUTE, T.ArrayType(T.StringType()))]), fmt)
    for column, name in zip(ROUTE_COLUMNS, (database, collection)):
        if name is not None:
            df = df.where(F.col(column) == _folder(F.lit(name), column)[1])
    return full_routes(df, [f.name for f in fields])


def full_routes(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of rows read from route folders, with routes under their full names."""
    full = {c: F.coalesce(F.col(LONG_ROUTE)[i], F.col(c)) for i, c in enumerate(ROUTE_COLUMNS)}
    return df.select(*(full[c].alias(c) if c in full else c for c in columns))
