"""Drop lines that repeat across documents, keeping each once."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines the same: no white space at the ends, A-Z as a-z."""
    return F.translate(F.trim(line, F.lit(" \t\n\x0b\x0c\r")), _UPPER, _LOWER)


@F.arrow_udf(T.StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    out = []
    for text, places in zip(texts, dropped):
        if text.is_valid:
            gone = set(places.as_py() or ())
            out.append("\n".join(x for i, x in enumerate(text.as_py().split("\n")) if i not in gone))
        else:
            out.append(None)
    return pa.array(out, pa.string())


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Drop the lines whose key is in at least ``min_documents`` documents, except in the first one.

    ``docs`` has ``doc_id`` and ``text``; all its columns come back, ``text`` without the dropped
    lines, with ``n_lines`` (before) and ``n_dropped``. Keys shorter than ``min_chars`` characters
    stay. The first document is the one with the smallest ``doc_id``; it keeps all its lines. A null
    text counts as one empty line and stays null. Rows without ``doc_id`` stay as they are and count for nothing;
    rows that repeat a ``doc_id`` count as one document.

    Only hashes of the keys (96 bits) are shuffled to count them, combined before the shuffle, so a
    line that is in every document makes no large group. Texts move once, to meet their dropped lines.
    """
    for name in ("n_lines", "n_dropped"):
        docs = docs.drop(name)
    lines = (docs.where("doc_id is not null and text is not null")
             .select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .select("doc_id", "place", line_key(F.col("line")).alias("key"))
             .where(F.char_length("key") >= min_chars)
             .select("doc_id", "place", F.xxhash64("key").alias("h"), F.hash("key").alias("g")))
    keys = ["h", "g"]
    if min_documents <= 2:
        counted = lines.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        repeated = counted.where("first < last" if min_documents == 2 else "true")
    else:
        counted = (lines.select("doc_id", *keys).distinct().groupBy(*keys)
                   .agg(F.min("doc_id").alias("first"), F.count("*").alias("documents")))
        repeated = counted.where(F.col("documents") >= min_documents)
    dropped = (lines.join(repeated.select(*keys, "first"), keys).where("doc_id <> first")
               .groupBy("doc_id").agg(F.collect_set("place").alias("_dropped")))
    joined = docs.join(dropped, "doc_id", "left")
    changed = F.col("_dropped").isNotNull()
    kept = _without_lines(F.when(changed, F.col("text")), F.col("_dropped"))
    return (joined.withColumns({
        "n_lines": F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))), F.lit(0)).cast("long") + 1,
        "n_dropped": F.when(changed, F.size("_dropped")).otherwise(0).cast("long"),
        "text": F.when(changed, kept).otherwise(F.col("text"))})
        .select(*docs.columns, "n_lines", "n_dropped"))
