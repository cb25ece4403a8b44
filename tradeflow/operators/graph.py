"""Connected components of a bipartite graph by iterated minimum labels.

Each round is two joins and two map-side combined aggregations over the edge
list; lineage is cut with ``checkpoint()`` into the cluster's checkpoint folder
every round, so a lost executor recomputes one round, not the whole history.
Each round also lets a node take its label's own label (pointer jumping). The
loop stops when a round changes no label; the driver only sees that count, and
a run that has not converged within ``max_rounds`` raises instead of returning
partial labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bipartite_components(edges: DataFrame, left: str, right: str,
                         max_rounds: int = 100) -> DataFrame:
    """Label every left node with the least left node in its component.

    ``edges`` holds distinct (left, right) pairs. Returns ``left, component``
    for left nodes that have edges.
    """
    from tradeflow.session import checkpoint_root
    checkpoint_root(edges.sparkSession)
    e = edges.select(left, right).distinct().checkpoint()
    labels = e.select(left).distinct().withColumn("component", F.col(left)).checkpoint()
    for _ in range(max_rounds):
        right_labels = (e.join(labels, left).groupBy(right)
                        .agg(F.min("component").alias("_rc")))
        new = (e.join(right_labels, right).groupBy(left)
               .agg(F.min("_rc").alias("_nc")))
        merged = (labels.join(new, left, "left")
                  .select(left, F.least("component", F.coalesce("_nc", "component"))
                          .alias("component")))
        # Pointer jumping: a node also takes its label's own label, which is in
        # the same component and never larger, so long chains collapse in a
        # logarithmic number of rounds instead of one hop per round.
        hop = merged.select(F.col(left).alias("_via"), F.col("component").alias("_hop"))
        merged = (merged.join(hop, merged["component"] == hop["_via"], "left")
                  .select(left, F.least("component", F.coalesce("_hop", "component"))
                          .alias("component"))).checkpoint()
        changed = merged.join(labels.withColumnRenamed("component", "_old"), left) \
            .where(F.col("component") != F.col("_old")).limit(1).count()
        labels = merged
        if not changed:
            return labels
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")
