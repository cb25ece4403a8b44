"""Exact-size uniform samples per stratum.

Every item gets a pseudo-random key from a hash of the seed and its identity,
so a sample depends on the data and the seed only, not on partitioning or on
task retries. Items whose key falls under a per-stratum threshold become
candidates (a few more than ``k`` expected), and only candidates are ranked,
so no stratum is ever sorted whole. A stratum that draws too few candidates is
redrawn with all its items as candidates, so every stratum yields exactly
``min(k, n)`` items. Stratum sizes and the picked items are small and are
materialised with ``checkpoint()``, as are the narrow keyed items, so the
input is read and parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MASK = (1 << 53) - 1
# Stratum tables up to this many rows are broadcast to the candidate filter.
MAX_BROADCAST_STRATA = 100_000


def _uniform(seed: int, cols) -> F.Column:
    h = F.xxhash64(F.lit(seed), *cols)
    return h.bitwiseAND(F.lit(_MASK)).cast("double") / F.lit(float(1 << 53))


def stratified_sample(items: DataFrame, strata, identity, k: int = 50, seed: int = 0,
                      copies: str | None = None) -> DataFrame:
    """``min(k, n)`` items per stratum, uniformly without replacement.

    ``identity`` columns name an item; with ``copies`` a row stands for that
    many identical items, each drawn on its own.
    """
    strata, identity = list(strata), list(identity)
    if copies:
        items = items.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies))))
    else:
        items = items.withColumn("_copy", F.lit(1))
    # The keyed items are narrow (identity, stratum, key): they are written once
    # to the checkpoint folder so the passes below never re-read the raw input.
    keyed = items.select(*strata, *identity, "_copy") \
        .withColumn("_u", _uniform(seed, [*identity, "_copy"])).checkpoint()
    margin = F.lit(float(k)) + F.lit(4.0) * F.sqrt(F.lit(float(k))) + F.lit(10.0)
    # Pass 1: stratum sizes, materialised in the checkpoint folder. Their row
    # count (one per stratum) is then known, which bounds the broadcast below.
    sizes = (keyed.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_t", F.least(F.lit(1.0), margin / F.col("_n")))).checkpoint()
    small = sizes.count() <= MAX_BROADCAST_STRATA
    sizes_side = F.broadcast(sizes) if small else sizes
    order = Window.partitionBy(*strata).orderBy("_u", *identity, "_copy")
    # Pass 2: candidates under each stratum's threshold, ranked; at most k kept.
    cand = keyed.join(sizes_side, strata).where(F.col("_u") < F.col("_t"))
    picked = cand.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k) \
        .drop("_n", "_t").checkpoint()
    short = (picked.groupBy(*strata).agg(F.count(F.lit(1)).alias("_got"))
             .join(sizes, strata, "right")
             .where(F.coalesce(F.col("_got"), F.lit(0)) < F.least(F.col("_n"), F.lit(k)))
             .select(*strata))
    if short.limit(1).count():
        # Rare: a stratum drew too few candidates; redraw it from all its items.
        redo = keyed.join(short, strata, "left_semi").withColumn(
            "_r", F.row_number().over(order)).where(F.col("_r") <= k)
        picked = picked.join(short, strata, "left_anti").unionByName(redo.select(*picked.columns))
    return picked.drop("_u", "_r", "_copy")
