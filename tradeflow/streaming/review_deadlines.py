"""Follow alerts and compliance reviews as two streams and tell which alerts were reviewed in time.

Either side may come first, so the streams are merged into one and both are kept for each
trade id in checkpointed state: the first delivery of the trade and its first finished
review. Both are minima, so the order of arrival does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DELIVERY = ("enqueued_time", "partition_id", "sequence_number", "is_illegal", "traderId")
_REVIEW = ("reviewed_at", "review_id", "reviewer", "outcome")


def alerts_and_reviews(flagged: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per trade id its first ``delivery`` and first finished ``review``, each null while it has none.

    ``flagged`` is a stream of flagged bus events, ``reviews`` one of compliance reviews.
    Pending reviews and rows without a trade id play no part.
    """
    delivery, review = F.struct(*_DELIVERY), F.struct(*_REVIEW)
    events = flagged.select("tradeId", delivery.alias("delivery"))
    finished = reviews.where("outcome is not null").select("tradeId", review.alias("review"))
    both = events.unionByName(finished, allowMissingColumns=True).where("tradeId is not null")
    return both.groupBy("tradeId").agg(F.min("delivery").alias("delivery"), F.min("review").alias("review"))


def review_status(current: DataFrame, deadline_hours: float = 24) -> DataFrame:
    """One row per alerted trade: ``in_time``, ``late``, or ``open`` without a finished review."""
    waited = F.unix_micros("review.reviewed_at") - F.unix_micros("delivery.enqueued_time")
    status = (F.when(F.col("review").isNull(), "open").when(waited <= int(deadline_hours * 3_600_000_000), "in_time")
              .otherwise("late"))
    return current.where("delivery.is_illegal").select(
        "tradeId", F.col("delivery.enqueued_time").alias("alerted_at"), "delivery.traderId", "review.reviewed_at",
        "review.reviewer", "review.outcome", status.alias("status"))
