"""Split each key's activity into sessions separated by a silence gap.

Events are first summarised per key and gap-wide time bucket: two events in the
same bucket are less than one gap apart, so they always share a session. That
summary is a map-side combined aggregation, so a key holding a third of all
events costs no more than any other. Only the bucket summaries, a few hundred
per key and week, are ordered per key to join neighbouring buckets into
sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
               distinct_col: str | None = None) -> DataFrame:
    """One row per session: ``key, session_start, session_end, events[, distinct]``.

    A new session starts when the time since the key's previous event exceeds
    ``gap_seconds``. With ``distinct_col``, also counts its distinct non-null
    values in each session as ``distinct``.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    micros = F.unix_micros(F.col(ts))
    ev = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull()) \
        .withColumn("_bucket", F.floor(micros / gap))
    # One map-side combined aggregation of the raw events feeds both the bucket
    # summaries and the distinct values, so the input is read and shuffled once.
    value = F.col(distinct_col) if distinct_col else F.lit(None).cast("string")
    cells = ev.groupBy(key, "_bucket", value.alias("_value")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n"))
    buckets = cells.groupBy(key, "_bucket").agg(F.min("_first").alias("_first"),
                                                F.max("_last").alias("_last"),
                                                F.sum("_n").alias("_n"))
    order = Window.partitionBy(key).orderBy("_bucket")
    running = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    prev_last = F.lag("_last").over(order)
    starts = buckets.withColumn(
        "_new", F.when(prev_last.isNull() | (
            F.unix_micros(F.col("_first")) - F.unix_micros(prev_last) > gap), 1).otherwise(0))
    labelled = starts.withColumn("_sid", F.sum("_new").over(running))
    sessions = labelled.groupBy(key, "_sid").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_n").alias("events"))
    if distinct_col is None:
        return sessions.drop("_sid")
    bucket_session = labelled.select(key, "_bucket", "_sid")
    values = cells.where(F.col("_value").isNotNull()).select(key, "_bucket", "_value")
    per_session = (values.join(bucket_session, [key, "_bucket"])
                   .groupBy(key, "_sid").agg(F.count_distinct("_value").alias("distinct")))
    return (sessions.join(per_session, [key, "_sid"], "left")
            .withColumn("distinct", F.coalesce(F.col("distinct"), F.lit(0)))
            .drop("_sid"))
