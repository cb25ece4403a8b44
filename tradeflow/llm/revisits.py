"""Resolve not-modified revisits in web archives to the full response they repeat.

An archive of WARC records stores a page's body once; later visits that found it unchanged are
short revisit records. Each revisit is joined, by canonical URL, with the latest earlier full
response. Its validators tell whether that response is the one the server meant. The result has
the response's body and its headers, updated by those that a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.session import checkpoint_root

#: Headers that a 304 answer updates (RFC 9110, section 15.4.5), and the validator it may repeat.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """One form for URLs of the same page.

    Scheme, ``www.``, default port, fragment and final slashes go, the host is lower-cased and
    query parameters are sorted. Null stays null.
    """
    bare = F.regexp_replace(url, r"(?s)#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"(?s)\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """A header's value; names match in any case."""
    return F.get(F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name), F.lit(0))["value"]


def latest_earlier(events: DataFrame) -> DataFrame:
    """For each event that is not full, the latest strictly earlier full one of its key.

    ``events`` has ``key, at`` (a timestamp)``, id, full``. Returns ``id, base_id`` for the others (null: none); of
    full events at the same time the greatest id counts. The events are sorted over all tasks by
    key and time, so a key with very many events spans several tasks; each task learns
    from the ones before it only the last full event of its first key.
    """
    checkpoint_root(events.sparkSession)
    events = events.withColumn("micros", F.unix_micros("at"))
    placed = events.repartitionByRange("key", "micros").withColumn("part", F.spark_partition_id()).checkpoint()
    full = F.when(F.col("full"), F.struct("micros", "id"))
    inside = Window.partitionBy("key", "part").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("key", "part").agg(F.max(full).alias("last")).withColumn("carried", F.max("last").over(before))
    found = placed.withColumn("own", F.max(full).over(inside)).where("not full")
    return (found.join(carried.where("carried is not null").select("key", "part", "carried"), ["key", "part"], "left")
            .select("id", F.coalesce("own.id", "carried.id").alias("base_id")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit record the content it stands for.

    ``records`` has ``record_id`` (unique), ``kind`` (``response`` or ``revisit``), ``url``,
    ``captured_at``, ``status``, ``headers`` (a map), ``payload_digest`` and ``body``; other columns are ignored.
    Full responses have status 200. Returns a row a revisit: ``record_id, url_key, captured_at,
    base_id, outcome, headers, body``. ``outcome`` is

    * ``resolved``: the strongest validator that both have (entity tag, then last modification,
      then payload digest) agrees; only then headers and body are filled;
    * ``changed``: it does not agree;
    * ``unconfirmed``: they have no validator in common;
    * ``missing``: no earlier full response, or the revisit has no URL or time.
    """
    revisits = records.where("kind = 'revisit'").select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", F.col("headers").alias("news"),
        F.col("payload_digest").alias("digest"))
    is_full = (F.col("kind") == "response") & F.coalesce(F.col("status") == 200, F.lit(False))
    events = (records.where((F.col("kind") == "revisit") | is_full)
              .select(canonical_url(F.col("url")).alias("key"), F.col("captured_at").alias("at"), F.col("record_id").alias("id"),
                      is_full.alias("full")).where("key is not null and at is not null"))
    base = records.where(is_full).select(F.col("record_id").alias("base_id"), F.col("headers").alias("old"),
                                         F.col("payload_digest").alias("old_digest"), F.col("body").alias("old_body"))
    both = (revisits.join(latest_earlier(events).withColumnRenamed("id", "record_id"), "record_id", "left")
            .join(base, "base_id", "left"))
    # Weak and strong tags of the same content are equal here (RFC 9110, section 8.8.3.2).
    tag = lambda h: F.regexp_replace(header(F.col(h), "etag"), r"^W/", "")
    agrees = F.coalesce(tag("news") == tag("old"),
                        header(F.col("news"), "last-modified") == header(F.col("old"), "last-modified"),
                        F.col("digest") == F.col("old_digest"))
    outcome = (F.when(F.col("base_id").isNull(), "missing").when(agrees, "resolved")
               .when(~agrees, "changed").otherwise("unconfirmed"))
    empty = F.create_map().cast("map<string,string>")
    news = F.map_filter(F.coalesce("news", empty), lambda k, v: F.lower(k).isin(*UPDATED_HEADERS))
    replaced = F.transform(F.map_keys("update"), lambda k: F.lower(k))
    merged = F.map_concat(F.map_filter(F.coalesce("old", empty), lambda k, v: ~F.array_contains(replaced, F.lower(k))), F.col("update"))
    resolved = F.col("outcome") == "resolved"
    return (both.withColumn("update", news).withColumn("outcome", outcome)
            .select("record_id", "url_key", "captured_at", "base_id", "outcome",
                    F.when(resolved, merged).alias("headers"), F.when(resolved, F.col("old_body")).alias("body")))
