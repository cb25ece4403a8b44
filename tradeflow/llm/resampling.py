"""Draw the documents that resemble a target collection most, at random but repeatably.

A document's features are its runs of words. Each feature falls into one of a fixed
number of hash buckets. A bucket's gain compares how common it is in the target
with how common it is in the documents; a document's weight is the sum of its
features' gains. Gumbel noise from the document's id turns the highest scores into a
draw without replacement, in proportion to the exponential of the weights.

The cut-off is found by counting: each round counts the scores above a few thresholds
and narrows the range between two of them. No sort of all documents is needed; only the
drawn rows are range-partitioned for their ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.text import small_batches
from tradeflow.session import checkpoint_root

#: Thresholds that one counting job tries.
THRESHOLDS = 31
#: Gains and noise are whole thousandths.
SCALE = 1000
# Words are runs of digits, letters a-z (A-Z count as them) and everything beyond ASCII.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _features(text: str | None, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """Buckets of all runs of 1 to ``longest`` words, and the number of words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    runs = words if longest == 1 else [b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets, len(words)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            own = [_features(text.as_py(), longest, buckets)[0] for text in batch.column(0)]
            total += np.bincount(np.concatenate([np.empty(0, np.int64), *own]), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths, with one feature added to each count."""
    s_all, t_all = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array([floor(SCALE * log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths from the seed and the id."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((draw + 0.5) / 2.0**32))).cast("long")


def _cutoff(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int]:
    """The greatest threshold that at least ``wanted`` rows reach, and how many rows exceed it.

    ``rows`` has at least that many rows. Each round is one exact count over them.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0
    while low < high:
        tries = sorted({low + (high - low) * i // (THRESHOLDS + 1) + 1 for i in range(THRESHOLDS + 1)})
        reached = rows.agg(*[F.count_if(value >= F.lit(t).cast("long")) for t in tries]).first()
        for t, n in zip(tries, reached):
            if n >= wanted:
                low = t
            else:
                high, above = t - 1, n
                break
    return low, above


def _ranked(drawn: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank``, 1 for the first row in the order; sorts within range partitions only."""
    parts = int(drawn.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id()
    # The id holds the partition in its upper bits and the place within it in the lower 33.
    placed = (drawn.repartitionByRange(max(parts, 1), *order).sortWithinPartitions(*order)
              .withColumn("part", F.shiftright(place, 33)).withColumn("place", place.bitwiseAND(F.lit(2**33 - 1)))
              .checkpoint())
    before, starts = 0, []
    for part, n in sorted(placed.groupBy("part").count().collect()):
        starts.append((part, before))
        before += n
    starts = placed.sparkSession.createDataFrame(starts, "part long, before long")
    return (placed.join(F.broadcast(starts), "part").withColumn("rank", F.col("before") + F.col("place") + 1)
            .drop("part", "place", "before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest_run: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Score all documents by their resemblance to ``target`` and draw ``percent`` in a hundred.

    ``docs`` has ``doc_id`` (an integer) and ``text``, ``target`` has ``text``; other columns are
    ignored. Returns ``doc_id, n_features, weight, score, rank``, all long: rank 1 is the highest
    score, ties go to the smaller id, and documents not drawn have none. Only documents with at
    least ``min_words`` words can be drawn, and the share is taken of their number.

    A null or empty text has no features and weight 0. Rows that repeat a ``doc_id`` are rows of
    their own. Rows without ``doc_id`` count in the statistics, but have no score and aren't drawn.
    With an empty target the rarest features weigh most. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    small_batches(spark)
    gains = bucket_gains(bucket_counts(docs, longest_run, buckets), bucket_counts(target, longest_run, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for text in batch.column(1):
                own, words = _features(text.as_py(), longest_run, buckets)
                sums.append((len(own), int(gains[own].sum()), words >= min_words))
            n, weight, long = zip(*sums) if sums else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(weight, pa.int64()), pa.array(long, pa.bool_())],
                ["doc_id", "n_features", "weight", "open"])

    scored = (docs.select(F.col("doc_id").cast("long"), "text")
              .mapInArrow(run, "doc_id long, n_features long, weight long, open boolean")
              .withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))
              .withColumn("open", F.expr("open and doc_id is not null")).checkpoint())
    candidates = scored.where("open")
    wanted = candidates.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast(T.LongType()).alias("rank"))
    score, above = _cutoff(candidates, F.col("score"), wanted)
    # Of the rows at the cut-off, those with the smallest ids fill the places left.
    last_id = ~_cutoff(candidates.where(F.col("score") == score), F.bitwise_not("doc_id"), wanted - above)[0]
    taken = F.col("open") & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= last_id)))
    ranked = _ranked(scored.where(taken).select(columns), [F.desc("score"), F.asc("doc_id")])
    # Repeated rows may share the last place; only as many as wanted keep a rank.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.select(*columns, "rank").union(scored.where(~taken).select(*columns, F.lit(None).cast("long")))
