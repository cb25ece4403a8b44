"""Document stores reached through a format and its options.

A store is whatever Spark can write to. File formats keep each destination in a folder of its
own under the option ``path``. Any other format gets the destination in two options, as
database connectors expect it, and documents with an ``_id`` that stays the same when a
micro-batch is written again. A store that replaces documents of the same ``_id`` then holds each once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradeflow.sinks.routed import ROUTE_COLUMNS, read_routed, rebalance_by_route, routed_schema
from tradeflow.sources.bus import FILE_FORMATS
from tradeflow.streaming.batches import write_batch_replacing
from tradeflow.streaming.router import with_trigger

POSITION = ("partition_id", "sequence_number")


@dataclass(frozen=True)
class Store:
    """A named store. ``route_options`` names the format's options for database and collection."""

    name: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    route_options: tuple[str, str] = ("database", "collection")

    @property
    def on_files(self) -> bool:
        return self.format in FILE_FORMATS

    def place(self, database: str, collection: str) -> dict[str, str]:
        """All options for one destination; a folder of its own on files."""
        if not self.on_files:
            return {**self.options, **dict(zip(self.route_options, (database, collection)))}
        path = f"{self.options['path'].rstrip('/')}/{database}/{collection}"
        return {**self.options, "path": path}


def append_to_store(rows: DataFrame, store: Store, database: str, collection: str) -> None:
    """Append a batch to one named destination of a store."""
    rows.write.format(store.format).options(**store.place(database, collection)).mode("append").save()


def start_store_stream(rows: DataFrame, store: Store, database: str, collection: str, checkpoint_path: str,
                       trigger: str | None = "availableNow") -> StreamingQuery:
    """Append a stream to one named destination of a store, through the format's own streaming writer."""
    writer = (rows.writeStream.format(store.format).outputMode("append").options(**store.place(database, collection))
              .option("checkpointLocation", checkpoint_path))
    return with_trigger(writer, trigger).start()


def with_document_ids(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add ``_id``: bus position, micro-batch and number of the copy, so that landed copies stay apart."""
    copy = F.row_number().over(Window.partitionBy(*POSITION).orderBy(F.lit(0)))
    return rows.withColumn("_id", F.concat_ws("-", *POSITION, F.lit(str(batch_id)), copy))


def write_batch(rows: DataFrame, batch_id: int, store: Store) -> None:
    """Write one micro-batch of routed documents to a store; writing it again replaces it.

    Files take all destinations in one pass. Other formats take one write for each destination,
    whose names are all that the driver sees.
    """
    if store.on_files:
        options = {k: v for k, v in store.options.items() if k != "path"}
        write_batch_replacing(rebalance_by_route(rows), batch_id, store.options["path"], fmt=store.format, options=options)
        return
    documents = with_document_ids(rows, batch_id)
    for database, collection in rows.select(*ROUTE_COLUMNS).distinct().toLocalIterator():
        route = F.col("route_db").eqNullSafe(database) & F.col("route_collection").eqNullSafe(collection)
        append_to_store(documents.where(route), store, database, collection)


def feed_stores(stores: list[Store], transform=None):
    """A ``foreachBatch`` callback that commits each micro-batch to every store.

    The batch is judged once and kept while the stores are written, one after another. It counts as
    done only when all have it. If one fails, the batch comes again and is replaced in those that had it.
    """
    if len({s.name for s in stores}) < len(stores):
        raise ValueError("stores need different names")

    def hook(batch: DataFrame, batch_id: int) -> None:
        rows = (transform(batch) if transform else batch).persist()
        try:
            for store in stores:
                write_batch(rows, batch_id, store)
        finally:
            rows.unpersist()
    return hook


def read_store(spark: SparkSession, store: Store, schema: T.StructType) -> DataFrame:
    """All documents of a store on files, with their routes."""
    return read_routed(spark, store.options["path"], routed_schema(schema, ("batch_id",)), fmt=store.format).select(schema.names)
