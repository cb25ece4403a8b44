"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (two integer columns) is connected with.

    Returns ``node, component``. Every round points each node at the least node among its
    neighbours' targets and follows one hop, so long chains shrink quickly. Sums of targets tell
    when nothing changes any more. Each round is written to the shared checkpoint folder.
    """
    a, b = edges.columns
    both = edges.select(F.explode(F.array(F.struct(F.col(a).alias("node"), F.col(b).alias("other")),
                                          F.struct(F.col(b).alias("node"), F.col(a).alias("other")))).alias("e")).select("e.*")
    both = both.distinct().checkpoint()
    state = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("component")).checkpoint()
    total = None
    while True:
        now = state.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return state
        total = now
        near = (both.join(state.select(F.col("node").alias("other"), F.col("component").alias("offer")), "other")
                .groupBy("node").agg(F.min("offer").alias("offer")))
        state = state.join(near, "node").select("node", F.least("component", "offer").alias("component"))
        hop = state.select(F.col("node").alias("via"), F.col("component").alias("hop"))
        state = (state.join(hop, state["component"] == hop["via"])
                 .select("node", F.least("component", "hop").alias("component")).checkpoint())
