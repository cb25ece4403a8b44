"""The message bus as a batch or streaming DataFrame.

Every bus event carries a binary ``body`` with one JSON trade and its position
(``partition_id``, ``sequence_number``) and ``enqueued_time``. Live buses
(Kafka-compatible endpoints, Event Hubs through its Kafka surface) and landed
copies on files expose the same columns, so the rest of the library does not
care where the events come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.sources.tables import table_path

BUS_SCHEMA = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("enqueued_time", T.TimestampType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

#: Formats whose streams follow the files of a folder. All others are live feeds.
FILE_FORMATS = ("parquet", "orc", "json")

#: Where live feeds keep what the bus columns hold. A feed that is not listed has the bus's own names.
FEED_COLUMNS = {
    "kafka": {"partition_id": "partition", "sequence_number": "offset", "enqueued_time": "timestamp", "partition_key": "key",
              "body": "value"},
    "eventhubs": {"partition_id": "partition", "sequence_number": "sequenceNumber", "enqueued_time": "enqueuedTime",
                  "partition_key": "partitionKey", "body": "body"},
}


def by_position(df: DataFrame, partitions: int) -> DataFrame:
    """Hash-partition bus events by (partition_id, sequence_number)."""
    return df.repartition(partitions, "partition_id", "sequence_number")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it yields too few partitions.

    Parsing JSON is CPU-bound. A landed table with many files or row groups is
    already split by the scan and is returned as it is (no shuffle); a small
    table stored as one row group would otherwise be parsed by a single task,
    so it is hash-partitioned by bus position into twice the default
    parallelism. Hashing the position is deterministic on retry without the
    sort a round-robin split needs, and keeps landed copies of an event together.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            return by_position(df, 2 * target)
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        pass
    return df


def read_bus(spark: SparkSession, root: str, for_parsing: bool = True) -> DataFrame:
    """The landed bus table as a batch DataFrame.

    With ``for_parsing`` (the default) a scan with too few partitions is spread
    over the cores first (see :func:`spread`); jobs that never parse the bodies
    pass false and skip that shuffle.
    """
    df = spark.read.parquet(table_path(root, "bus_messages"))
    return spread(df) if for_parsing else df


def read_bus_stream(spark: SparkSession, fmt: str, options: dict[str, str], columns: dict[str, str] | None = None,
                    max_per_trigger: int | None = None) -> DataFrame:
    """The bus as a stream from its earliest event, through any format that Spark can stream.

    ``options`` go to the format as they are: a ``path`` for files, an endpoint for a live feed, which
    needs no path. ``columns`` tells which source column holds each bus column; what it leaves
    out is null. By default the format's own names apply (:data:`FEED_COLUMNS`), or those of the
    bus. ``max_per_trigger`` bounds a micro-batch, in files or for ``kafka`` in events; other feeds
    have options of their own for that. It never changes the rows.
    """
    columns = columns or FEED_COLUMNS.get(fmt) or {f.name: f.name for f in BUS_SCHEMA}
    reader = spark.readStream.format(fmt)
    if fmt in FILE_FORMATS:
        reader = reader.schema(T.StructType([T.StructField(columns[f.name], f.dataType) for f in BUS_SCHEMA if f.name in columns]))
    if fmt == "kafka":
        reader = reader.option("startingOffsets", "earliest")
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger" if fmt == "kafka" else "maxFilesPerTrigger", str(max_per_trigger))
    feed = reader.options(**options).load()
    return feed.select(*[(F.col(columns[f.name]) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in BUS_SCHEMA])
