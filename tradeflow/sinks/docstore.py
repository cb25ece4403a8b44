"""Offer rows to a document store that may refuse some, and return what it refused.

A store refuses destinations by their names, so :func:`name_error` tells which rows it
would take before anything is sent. :func:`write_accepted` writes those with Spark's partitioned writer and
reports the others. :func:`insert_by_route` is for stores that are only reached through a
client library: one client for each task, one bulk insert for each route. In both, a refusal affects
only its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.sinks.routed import ROUTE_COLUMNS, rebalance_by_route

STATUS_FIELDS = [T.StructField("status", T.StringType()), T.StructField("error", T.StringType())]


class DocumentStore(Protocol):
    def insert_many(self, database: str, collection: str, docs: list[dict],
                    part: str) -> str | None:
        """Insert documents into one route; return an error message or None.

        ``part`` names this bulk insert. It is the same when a task or micro-batch is repeated, so
        a store can replace what the first attempt left.
        """


#: Characters that document databases reserve in the names of databases, and their longest names in bytes.
RESERVED_IN_DATABASE = r'[/\\. "$*<>:|?\x00]'
MAX_DATABASE_BYTES, MAX_NAMESPACE_BYTES = 63, 255


def name_error(database: Column | str, collection: Column | str) -> Column:
    """Why a document database would refuse a destination; null if it would not."""
    db, coll = (F.col(c) if isinstance(c, str) else c for c in (database, collection))
    return (F.when(F.coalesce(db, F.lit("")) == "", F.lit("database name is empty"))
            .when(F.coalesce(coll, F.lit("")) == "", F.lit("collection name is empty"))
            .when(db.rlike(RESERVED_IN_DATABASE), F.concat(F.lit("invalid database name: "), db))
            .when(F.octet_length(db) > MAX_DATABASE_BYTES, F.lit("database name is too long"))
            .when(coll.rlike(r"[$\x00]|^system\."), F.concat(F.lit("invalid collection name: "), coll))
            .when(F.octet_length(db) + F.octet_length(coll) + 1 > MAX_NAMESPACE_BYTES, F.lit("namespace is too long")))


def write_accepted(rows: DataFrame, path: str, batch_id: int, db_col: str = "route_db",
                   coll_col: str = "route_collection") -> DataFrame:
    """Write the rows whose destination has a valid name, and return all rows with status and error.

    Writing the same batch again replaces it. Each row is ``written`` or ``failed``, by its names alone.
    """
    from tradeflow.streaming.batches import write_batch_replacing
    error = name_error(db_col, coll_col)
    accepted = rows.where(error.isNull()).withColumnsRenamed(dict(zip((db_col, coll_col), ROUTE_COLUMNS)))
    write_batch_replacing(rebalance_by_route(accepted), batch_id, path)
    return rows.withColumn("error", error).select(
        *rows.columns, F.when(F.col("error").isNull(), "written").otherwise("failed").alias("status"), "error")


def insert_by_route(df: DataFrame, store_factory, db_col: str = "route_db",
                    coll_col: str = "route_collection", keep=None,
                    doc_columns=None, batch_id: int = 0) -> DataFrame:
    """Offer every row to the store at its route; return rows with status and error.

    ``store_factory`` is called once per task to build a client. ``keep`` names
    the input columns returned next to the status (all by default);
    ``doc_columns`` the columns stored in each document (all by default). ``batch_id`` is the
    micro-batch, which becomes a part of each insert's name.
    """
    keep = list(keep or df.columns)
    doc_columns = list(doc_columns or df.columns)
    out_schema = T.StructType([df.schema[c] for c in keep] + STATUS_FIELDS)
    needed = list(dict.fromkeys([*keep, *doc_columns, db_col, coll_col]))
    # One order for the same rows: a repeated task then cuts the same batches and replaces its files.
    order = [c for c in needed if not isinstance(df.schema[c].dataType, T.MapType)]
    tagged = df.select(*needed, F.spark_partition_id().alias("_part")).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = store_factory()
        for number, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            part = f"batch-{batch_id}-part-{batch.column('_part')[0].as_py():05d}-{number:05d}"
            routes: dict[tuple, list[int]] = {}
            for i, route in enumerate(zip(batch.column(db_col).to_pylist(), batch.column(coll_col).to_pylist())):
                routes.setdefault(route, []).append(i)
            docs = batch.select(doc_columns).to_pylist()
            error: list[str | None] = [None] * batch.num_rows
            for (db, coll), places in routes.items():
                try:
                    message = store.insert_many(db, coll, [docs[i] for i in places], part)
                except Exception as exc:
                    message = f"{type(exc).__name__}: {exc}"
                if message:
                    for i in places:
                        error[i] = message
            status = pa.array(["failed" if e else "written" for e in error], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), status, pa.array(error, pa.string())], [*keep, "status", "error"])

    return tagged.mapInArrow(run, out_schema)
