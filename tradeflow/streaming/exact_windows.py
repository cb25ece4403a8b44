"""Window totals that correct themselves when an earlier delivery of a trade arrives late.

Only the first delivery of a trade counts, but deliveries arrive in any order. Two
checkpointed queries keep the totals right at any time:

1. The first remembers for each trade id the delivery that counts, with its share in
   the windows. When an earlier one arrives, it writes the old share with a minus sign and
   the new one with a plus sign. Shares that stay are never written again.
2. The second adds up these changes for each window, in streaming state, and emits the
   windows that a micro-batch changed.

Prices are summed as whole numbers of a power of two, which fits every 32-bit price, so taking a
share out again leaves no rounding error, whatever the order.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.times import iso_instant, utc_trunc
from tradeflow.streaming.monitors import current_values, start_update_stream
from tradeflow.streaming.router import with_trigger

CHANGE_SCHEMA = ("measure string, window_key string, window_start timestamp, unit int, trades bigint, volume bigint, "
                 "amount decimal(38,0)")
_SHARE = "traderId string, symbol string, trade_time timestamp, alert boolean, price double, quantity bigint"
_WINDOW = ["measure", "window_key", "window_start"]


def _share() -> Column:
    """What a delivery with its ``trade_time`` adds to the windows if it counts; null if nothing."""
    priced = ((F.col("disposition") == "routed") & F.col("symbol").isNotNull() & (F.col("quantity") > 0)
              & (F.col("price") > 0) & ~F.isnan("price"))
    alert = F.col("is_illegal") & F.col("traderId").isNotNull()
    share = F.struct("traderId", "symbol", "trade_time", F.coalesce(alert, F.lit(False)).alias("alert"),
                     F.when(priced, F.col("price").cast("double")).alias("price"), F.col("quantity").cast("long").alias("quantity"))
    return F.when(F.col("trade_time").isNotNull() & (alert | priced), F.to_json(share, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}))


def _replace_shares(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Emit what changes when these deliveries of a group of trades arrive; rows without a trade id all count."""
    counted = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
    changes, before = [], {}
    for frame in frames:
        for trade, *row in zip(*(frame[c].tolist() for c in ("trade", "at", "partition_id", "sequence_number", "share"))):
            if trade.startswith("p"):
                changes.append((row[3], 1))
                continue
            old = counted.get(trade)
            if old is None or row[:3] < old[:3]:
                before.setdefault(trade, old)
                counted[trade] = row
    if before:
        state.update((zlib.compress(json.dumps(counted).encode(), 1),))
    for trade, old in before.items():
        share = counted[trade][3]
        if old is None:
            changes.append((share, 1))
        elif old[3] != share:
            changes += [(share, 1), (old[3], -1)]
    changes = [c for c in changes if c[0] is not None]
    if changes:
        yield pd.DataFrame(changes, columns=["share", "sign"])


def deliveries(rows: DataFrame) -> DataFrame:
    """Each bus event's trade, place in the order of deliveries, and share in the windows."""
    trade = F.coalesce(F.concat(F.lit("t"), F.col("tradeId")), F.concat_ws(":", F.lit("p"), "partition_id", "sequence_number"))
    # A column of its own, so that Spark reads each time once, however often the share refers to it.
    timed = rows.withColumn("trade_time", iso_instant(F.col("timestamp")))
    return timed.select(trade.alias("trade"), F.unix_micros("enqueued_time").alias("at"), "partition_id", "sequence_number",
                        _share().alias("share"))


def window_changes(rows: DataFrame, groups: int = 2**14) -> DataFrame:
    """Signed changes of the windows, from a stream of flagged and routed bus events.

    ``trader_alerts`` counts alerts in ten-minute windows that start every five minutes;
    ``symbol_vwap`` sums routed trades by minute. Both go by trade time.

    Trades are remembered in ``groups`` by a hash of their id, as one call of Python for each trade costs far more than
    the work itself. A micro-batch rewrites the groups that it touches, so a stream of many small ones over a
    long history wants more groups. The number must stay the same over restarts.
    """
    kept = (deliveries(rows)
            .withColumn("group", F.pmod(F.xxhash64("trade"), F.lit(groups))).groupBy("group")
            .applyInPandasWithState(_replace_shares, "share string, sign int", "counted binary", "append", "NoTimeout"))
    infinite = F.col("price") == float("inf")
    # The price is a whole number of this power of two; rounding of the logarithm is allowed for.
    unit = F.when(infinite, F.lit(2000)).otherwise(F.floor(F.log2("price") / 16) * 16 - 24).cast("int")
    units = F.when(infinite, F.lit(1.0)).otherwise(F.col("price") / F.pow(F.lit(2.0), "unit")).cast("decimal(20,0)")
    shares = (kept.select(F.col("sign").cast("long").alias("sign"), F.from_json("share", _SHARE).alias("s")).select("sign", "s.*")
              .withColumns({"unit": unit, "slide": utc_trunc(F.col("trade_time"), 300), "minute": utc_trunc(F.col("trade_time"), 60)})
              .withColumn("units", units))
    changes = [
        "'trader_alerts', traderId, if(alert, slide, null), 0, sign, null, null",
        "'trader_alerts', traderId, if(alert, slide - interval 5 minutes, null), 0, sign, null, null",
        "'symbol_vwap', symbol, if(price is not null, minute, null), unit, sign, sign * quantity, units * cast(sign * quantity as decimal(11,0))"]
    changes = F.array(*[F.expr(f"struct({c})").cast(f"struct<{CHANGE_SCHEMA}>") for c in changes])
    return shares.select(F.inline(F.filter(changes, lambda change: change["window_start"].isNotNull())))


def start_window_changes(rows: DataFrame, changes_path: str, checkpoint_path: str,
                         trigger: str | None = "availableNow") -> StreamingQuery:
    """Append the changes that a stream of flagged and routed events makes to the windows."""
    writer = (window_changes(rows).writeStream.format("parquet").outputMode("append").option("path", changes_path)
              .option("checkpointLocation", checkpoint_path))
    return with_trigger(writer, trigger).start()


def start_window_totals(spark: SparkSession, changes_path: str, totals_path: str, checkpoint_path: str,
                        trigger: str | None = "availableNow") -> StreamingQuery:
    """Keep the windows' totals from their changes; each micro-batch appends the windows that it changed."""
    changes = spark.readStream.schema(CHANGE_SCHEMA).parquet(changes_path)
    totals = changes.groupBy(*_WINDOW, "unit").agg(*[F.sum(c).alias(c) for c in ("trades", "volume", "amount")])
    return start_update_stream(totals, totals_path, checkpoint_path, trigger)


def window_totals(updates: DataFrame) -> DataFrame:
    """The current windows: ``measure, window_key, window_start, window_end, trades, volume, vwap``."""
    current = current_values(updates, [*_WINDOW, "unit"]).where("trades <> 0")
    paid = F.sum(F.col("amount").cast("double") * F.pow(F.lit(2.0), "unit"))
    length = F.when(F.col("measure") == "trader_alerts", F.expr("interval 10 minutes")).otherwise(F.expr("interval 1 minute"))
    return (current.groupBy(*_WINDOW).agg(F.sum("trades").alias("trades"), F.sum("volume").alias("volume"), paid.alias("paid"))
            .select(*_WINDOW, (F.col("window_start") + length).alias("window_end"), "trades", "volume",
                    (F.col("paid") / F.col("volume")).alias("vwap")))
