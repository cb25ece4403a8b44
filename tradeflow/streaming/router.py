"""Checkpointed streaming routers over the bus.

Every router is a narrow plan (parse, flag, route) into one sink, so a
micro-batch is read once however many destinations it feeds. The file sink
records each committed micro-batch in its own log, which readers honour: a
restart from the checkpoint, or a retried micro-batch, neither adds nor loses
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.codec import TRADE_FIELDS
from tradeflow.functions.rules import RuleSet
from tradeflow.operators.parse import parse_trades
from tradeflow.operators.route import assign_disposition, route_unvalidated
from tradeflow.operators.validate import flag_illegal, flag_normalized
from tradeflow.sinks.routed import ROUTE_COLUMNS, with_route_folders
from tradeflow.sources.bus import by_position, read_bus_stream

POSITION = ("partition_id", "sequence_number")


def open_bus_stream(spark: SparkSession, source_format: str, source_options: dict[str, str],
                    max_per_trigger: int | None = None, parallelism: int | None = None,
                    source_columns: dict[str, str] | None = None) -> DataFrame:
    """The bus as a stream from its earliest position (see :func:`tradeflow.sources.bus.read_bus_stream`).

    ``parallelism`` spreads each micro-batch over that many tasks by bus position before parsing, for
    sources that deliver few large partitions. (``kafka`` has ``minPartitions``, which needs no shuffle.)
    """
    bus = read_bus_stream(spark, source_format, source_options, source_columns, max_per_trigger)
    return by_position(bus, parallelism) if parallelism else bus


def validated_rows(bus: DataFrame, catalog: dict[str, RuleSet] | None = None,
                   keep=POSITION, normalize_classes: bool = False) -> DataFrame:
    """Parse, flag and route bus events (batch or stream).

    With ``normalize_classes`` the rule set is chosen by the normalised class
    (``Fixed Income`` is judged as ``fixed_income``) instead of the exact text.
    """
    trades = parse_trades(bus, keep=keep)
    if normalize_classes:
        return assign_disposition(flag_normalized(trades, catalog).drop("rule_class"))
    return assign_disposition(flag_illegal(trades, catalog))


def with_trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def start_partitioned(rows: DataFrame, output_path: str, checkpoint_path: str,
                      trigger: str | None = "availableNow",
                      partition_by=ROUTE_COLUMNS, name: str | None = None) -> StreamingQuery:
    """Append a stream to a file dataset partitioned by route, with a checkpoint.

    Rows are grouped by route within each micro-batch (adaptive rebalance), so
    a batch writes few files per route however many tasks parsed it.
    """
    if tuple(partition_by) == tuple(ROUTE_COLUMNS):
        rows = with_route_folders(rows)
    writer = (rows.hint("rebalance", *partition_by).writeStream.format("parquet").outputMode("append")
              .partitionBy(*partition_by).option("path", output_path)
              .option("checkpointLocation", checkpoint_path))
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def start_validated_router(spark: SparkSession, source_format: str,
                           source_options: dict[str, str], output_path: str,
                           checkpoint_path: str, catalog: dict[str, RuleSet] | None = None,
                           trigger: str | None = "availableNow",
                           max_per_trigger: int | None = None,
                           parallelism: int | None = None, normalize_classes: bool = False,
                           source_columns: dict[str, str] | None = None) -> StreamingQuery:
    """Flagship: validate, alert and route bus events as a checkpointed stream.

    Alerts land only in ``alerts/illegal_trades``, undetermined and unroutable
    rows in ``quarantine/<disposition>``, every other trade in its normalised
    ``<class>/<capture system>``; all in one partitioned append per micro-batch.
    ``trigger`` is ``availableNow`` (drain what is there, then stop), ``once``,
    or a processing-time interval such as ``"30 seconds"`` for a continuous run.
    ``normalize_classes`` opts in to choosing rules by the normalised class.
    """
    bus = open_bus_stream(spark, source_format, source_options, max_per_trigger, parallelism, source_columns)
    rows = validated_rows(bus, catalog, normalize_classes=normalize_classes)
    return start_partitioned(rows, output_path, checkpoint_path, trigger)


def start_unvalidated_router(spark: SparkSession, source_format: str,
                             source_options: dict[str, str], output_path: str,
                             checkpoint_path: str, trigger: str | None = "availableNow",
                             max_per_trigger: int | None = None,
                             parallelism: int | None = None,
                             source_columns: dict[str, str] | None = None) -> StreamingQuery:
    """Route bus events by normalised class and capture system, without rules."""
    bus = open_bus_stream(spark, source_format, source_options, max_per_trigger, parallelism, source_columns)
    rows = route_unvalidated(parse_trades(bus))
    return start_partitioned(rows, output_path, checkpoint_path, trigger)


def start_single_destination(spark: SparkSession, source_format: str,
                             source_options: dict[str, str], output_path: str,
                             checkpoint_path: str, database: str = "Trades",
                             collection: str = "Collection1",
                             trigger: str | None = "availableNow",
                             source_columns: dict[str, str] | None = None) -> StreamingQuery:
    """Append every parsed event, unvalidated, to one fixed destination."""
    bus = open_bus_stream(spark, source_format, source_options, source_columns=source_columns)
    rows = parse_trades(bus, keep=()).select(*TRADE_FIELDS) \
        .withColumn("route_db", F.lit(database)).withColumn("route_collection", F.lit(collection))
    return start_partitioned(rows, output_path, checkpoint_path, trigger)


def start_raw_copy(spark: SparkSession, source_format: str, source_options: dict[str, str],
                   output_path: str, checkpoint_path: str, max_per_trigger: int | None = None,
                   trigger: str | None = "availableNow") -> StreamingQuery:
    """Copy bus events with their position metadata, unchanged, to a file dataset."""
    bus = open_bus_stream(spark, source_format, source_options, max_per_trigger)
    rows = bus.select("partition_id", "sequence_number", "enqueued_time", "body")
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    return with_trigger(writer, trigger).start()


def start_publisher(rows: DataFrame, checkpoint_path: str, fmt: str = "parquet",
                    path: str | None = None, options: dict[str, str] | None = None,
                    trigger: str | None = "availableNow") -> StreamingQuery:
    """Publish a stream of trades as JSON messages keyed by symbol.

    ``kafka`` sends each message with the symbol as key (one symbol stays in
    order on one bus partition); file formats append messages to ``path``.
    """
    from tradeflow.sinks.publish import to_messages
    messages = to_messages(rows)
    if fmt == "kafka":
        messages = messages.select(F.col("partition_key").cast("binary").alias("key"),
                                   F.col("body").alias("value"))
    writer = (messages.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint_path).options(**(options or {})))
    if path:
        writer = writer.option("path", path)
    return with_trigger(writer, trigger).start()


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None,
               stop_on_timeout: bool = True) -> StreamingQuery:
    """Wait for a run; a stream that ends with an error raises it here.

    Without a timeout this waits until the query ends (a drain stops by itself;
    a continuous router runs until stopped). With one, the wait ends after that
    many seconds and the query is stopped, unless ``stop_on_timeout`` is false,
    in which case it keeps running and only the wait ends.
    """
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else \
        query.awaitTermination()
    if finished is False and stop_on_timeout:
        query.stop()
    if query.exception():
        raise query.exception()
    return query


def disposition_schema(price_type: T.DataType = T.FloatType()) -> T.StructType:
    """Schema of flagship output rows, for reading destinations back."""
    from tradeflow.functions.codec import trade_schema
    fields = [T.StructField("partition_id", T.IntegerType()),
              T.StructField("sequence_number", T.LongType())]
    fields += list(trade_schema(price_type).fields)
    fields += [T.StructField("is_illegal", T.BooleanType()),
               T.StructField("disposition", T.StringType()),
               T.StructField("route_db", T.StringType()),
               T.StructField("route_collection", T.StringType())]
    return T.StructType(fields)
