"""Missing numbers in per-partition sequences, without one task per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sequences are cut into blocks of this many numbers. Sorting happens within a
# block only, so a hot bus partition is spread over many tasks; block bounds
# are then compared in a second, tiny pass.
DEFAULT_BLOCK = 1 << 20


def sequence_gaps(df: DataFrame, group: str = "partition_id", seq: str = "sequence_number",
                  block: int = DEFAULT_BLOCK) -> DataFrame:
    """Maximal runs of numbers absent between each group's least and greatest value.

    Returns ``group, gap_start, gap_end, missing``. Repeated rows do not matter.
    """
    present = df.select(group, seq).where(F.col(seq).isNotNull()).distinct() \
        .withColumn("_block", F.floor(F.col(seq) / F.lit(block)))
    within = Window.partitionBy(group, "_block").orderBy(seq)
    inner = (present.withColumn("_next", F.lead(seq).over(within))
             .where(F.col("_next") > F.col(seq) + 1)
             .select(group, (F.col(seq) + 1).alias("gap_start"),
                     (F.col("_next") - 1).alias("gap_end")))
    bounds = present.groupBy(group, "_block").agg(F.min(seq).alias("_lo"), F.max(seq).alias("_hi"))
    across = Window.partitionBy(group).orderBy("_block")
    between = (bounds.withColumn("_next_lo", F.lead("_lo").over(across))
               .where(F.col("_next_lo") > F.col("_hi") + 1)
               .select(group, (F.col("_hi") + 1).alias("gap_start"),
                       (F.col("_next_lo") - 1).alias("gap_end")))
    return inner.unionByName(between).withColumn(
        "missing", F.col("gap_end") - F.col("gap_start") + 1)
