"""Language of texts: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.text import small_batches

LENGTHS = (1, 2, 3)
BUCKETS = 1 << 16
UNDETERMINED = "und"
_PIECE = 1 << 18
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def _features(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of the text's lower-cased character n-grams, piece by piece.

    A run of white space is one blank and a digit counts as a blank, so layout and
    numbers say little. Pieces overlap so that no n-gram is lost or counted twice.
    """
    body = " " + " ".join(text.lower().split()) + " "
    step = max(LENGTHS) - 1
    for at in range(0, max(1, len(body) - step), _PIECE):
        code = np.frombuffer(body[at:at + _PIECE + step].encode("utf-32-le", "surrogatepass"), np.uint32)
        code = np.where((code >= 48) & (code < 58), np.uint32(32), code)
        last = at + _PIECE + step >= len(body)
        total = np.zeros(len(code), np.uint32)
        for n in LENGTHS:
            if len(code) < n:
                break
            # total[i] hashes the n characters from place i on.
            total = total[:len(code) - n + 1] + code[n - 1:] * _FACTORS[n - 1]
            spread = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield (spread if last else spread[:_PIECE]) >> np.uint32(16)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


class LanguageModel:
    """Log probabilities of the buckets, a column a language, and of the languages."""

    def __init__(self, languages: list[str], weight: np.ndarray, prior: np.ndarray):
        self.languages, self.weight, self.prior = languages, weight, prior

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability, from 0 to 1."""
        if not text or not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        total = self.prior.astype(np.float64)
        for bucket in _features(text):
            count = np.bincount(bucket, minlength=BUCKETS) if len(bucket) > BUCKETS else None
            total = total + (count @ self.weight if count is not None else self.weight[bucket].sum(axis=0, dtype=np.float64))
        chance = np.exp(total - total.max())
        best = int(np.argmax(total))
        return self.languages[best], float(chance[best] / chance.sum())


def fit_language_model(labelled: DataFrame, sample_chars: int = 60_000_000) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``; rows where either is null are ignored.

    Counts are summed by Spark, so only one row a language reaches the driver. A corpus longer than
    ``sample_chars`` characters is sampled down to about that size by hash of the text. All other
    steps cover all rows. Without any labelled row, every text is undetermined.
    """
    small_batches(labelled.sparkSession)
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    size = rows.select(F.sum(F.length("text").cast("double"))).first()[0] or 0.0
    if size > sample_chars:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * sample_chars / size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                lang = lang.as_py()
                own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                texts[lang] = texts.get(lang, 0) + 1
                for bucket in _features(text.as_py()):
                    own += np.bincount(bucket, minlength=BUCKETS)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(seen) + 1)), pa.array(np.append(seen, -1).astype(np.int32)),
                 pa.array(np.append(own[seen], texts[lang]))], ["lang", "bucket", "n"])

    table = (rows.mapInArrow(run, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
             .groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).orderBy("lang"))
    languages, columns, texts = [], [], []
    for row in table.toLocalIterator():
        count = np.full(BUCKETS, 0.5)
        for bucket, n in row.counts:
            if bucket < 0:
                texts.append(n)
            else:
                count[bucket] += n
        languages.append(row.lang)
        columns.append(np.log(count / count.sum()))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    return LanguageModel(languages, np.stack(columns, axis=1).astype(np.float32), np.log(np.array(texts) / sum(texts)))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, to all rows.

    Texts that are null or have no letter get ``und`` and 0. Columns of these names are replaced.
    The model, a quarter of a megabyte a language, is broadcast.
    """
    small_batches(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        found = [held.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    found = F.arrow_udf(run, "struct<lang:string,score:double>").asNondeterministic()(F.col("text"))
    return (docs.drop("lang_pred", "score").withColumn("_found", found)
            .withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found"))
