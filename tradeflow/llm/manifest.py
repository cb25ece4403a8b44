"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are the leaves of one tree for each group. Eight consecutive nodes become their
parent until one node, the group's subroot, remains; the subroots become the root in
the same way. A digest is the lower-case hexadecimal SHA-256 of its inputs, one after another.

Builders work on aligned blocks of ``8 ** BLOCK_LEVELS`` nodes, which hold whole subtrees.
Each appends its nodes to a log in the order in which they are complete, so a parent stands right
after its last child. How many nodes are complete by then follows from the sizes of the
subtrees, so a proof finds its siblings in the log by their position, without a search or an index.
Blocks' top nodes are the leaves of the next layer, until each tree has one node left.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.session import checkpoint_root

ARITY = 8
#: Levels above the leaves of a block; a block has 4,096 leaves.
BLOCK_LEVELS = 4
BLOCK = ARITY**BLOCK_LEVELS
_HEX = 64
_PROOF = "array<struct<before:string,after:string>>"
_ARROW_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*columns: Column | str) -> Column:
    """Digest of a row: each value as its size in UTF-8 bytes, ``:`` and itself, or ``-`` if it is null."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; equal to the manifest's root if neither was changed."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _height(leaves: int, whole_block: bool) -> int:
    """Levels above the leaves; a block among others always reaches the same level."""
    height = 0
    while whole_block and height < BLOCK_LEVELS or ARITY**height < leaves:
        height += 1
    return height


def log_position(level: int, place: np.ndarray, leaves: int, height: int) -> np.ndarray:
    """Where the nodes at these places of a level stand in the log of a tree with so many leaves."""
    end = np.minimum((np.asarray(place) + 1) * ARITY**level, leaves)
    position = -1
    for other in range(height + 1):
        size = ARITY**other
        # Up to its own level, all nodes over the leaves so far are complete; above it, only those that ended earlier.
        position = position + (-(-end // size) if other <= level else (end - 1) // size)
    return position


def _build(leaves: list[bytes], height: int) -> bytes:
    """The log of one block: hexadecimal digests, each node right after the last of its children."""
    log: list[bytes] = []
    open_: list[list[bytes]] = [[] for _ in range(height + 1)]
    for i, leaf in enumerate(leaves, 1):
        log.append(leaf)
        node = leaf
        for level in range(1, height + 1):
            open_[level].append(node)
            if i % ARITY**level and i < len(leaves):
                break
            node = sha256(b"".join(open_[level])).hexdigest().encode()
            open_[level].clear()
            log.append(node)
    return b"".join(log)


def _write_log(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    leaves = [x.encode() for x in block.column("digest").to_pylist()]
    height = _height(len(leaves), block.column("blocks")[0].as_py() > 1)
    log = _build(leaves, height)
    return pa.table({**{c: block.column(c)[:1] for c in ("tree", "block", "blocks")},
                     "leaves": pa.array([len(leaves)], pa.int64()), "height": pa.array([height], pa.int32()),
                     "log": pa.array([log], pa.binary()), "top": [log[-_HEX:].decode()]})


def _extract(leaves: pa.Table, logs: pa.Table) -> pa.Table:
    """Give each leaf its siblings from the block's log, followed by the proof of the block's own top."""
    if not leaves.num_rows:
        return leaves.append_column("proof", pa.array([], _ARROW_PROOF))
    n, height, log, above = (logs.column(c)[0].as_py() for c in ("leaves", "height", "log", "above"))
    log = log.decode()
    place = leaves.column("place").to_numpy() % BLOCK
    levels = []
    for level in range(height):
        width = -(-n // ARITY**level)
        digests = [log[at * _HEX:(at + 1) * _HEX] for at in log_position(level, np.arange(width), n, height).tolist()]
        siblings = [{"before": "".join(digests[i - i % ARITY:i]), "after": "".join(digests[i + 1:i - i % ARITY + ARITY])}
                    for i in range(width)]
        levels.append([siblings[i] for i in (place // ARITY**level).tolist()])
    proofs = [[*own, *above] for own in zip(*levels)] if levels else [above] * len(place)
    return leaves.append_column("proof", pa.array(proofs, _ARROW_PROOF))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 in each ``tree``, with its ``block`` and the tree's number of ``blocks``.

    Rows are sorted within range partitions only, however many rows one tree has.
    """
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    at = F.monotonically_increasing_id()
    # The id holds the partition in its upper bits and the row's place there in the lower 33.
    placed = (rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
              .withColumns({"part": F.shiftright(at, 33), "at": at.bitwiseAND(F.lit(2**33 - 1))}).checkpoint())
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    # One row for each tree in each partition, whatever the number of rows.
    before = F.expr("coalesce(sum(n) over (partition by tree order by part rows between unbounded preceding and 1 preceding), 0)")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"),
                       F.ceil(F.expr("sum(n) over (partition by tree)") / BLOCK).alias("blocks"))
    return (placed.join(runs, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
            .withColumn("block", F.floor(F.col("place") / BLOCK)).drop("part", "at", "shift").checkpoint())


def _layers(leaves: DataFrame) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """The leaves and logs of each layer, from the lowest up, and the last node of each tree: ``tree, top``."""
    layers, tops = [], None
    while True:
        logs = (leaves.select("tree", "block", "blocks", "place", "digest").groupBy("tree", "block")
                .applyInArrow(_write_log, "tree string, block long, blocks long, leaves long, height int, log binary, top string")
                .checkpoint())
        layers.append((leaves, logs))
        complete = logs.where("blocks = 1").select("tree", "top")
        tops = tops.union(complete) if tops else complete
        parts = logs.where("blocks > 1")
        if parts.isEmpty():
            return layers, tops
        leaves = parts.select("tree", F.col("block").alias("place"), F.floor(F.col("block") / BLOCK).alias("block"),
                              F.ceil(F.col("blocks") / BLOCK).alias("blocks"), F.col("top").alias("digest"))


def _proven(layers: list[tuple[DataFrame, DataFrame]], ends: DataFrame) -> DataFrame:
    """Add ``proof`` to the lowest layer's leaves. ``ends`` has ``tree, above``: how the proof goes on after a tree's last node."""
    higher = None
    for leaves, logs in reversed(layers):
        above = logs.where("blocks = 1").select("tree", "block").join(ends, "tree")
        if higher:
            above = above.union(higher.select("tree", "place", "proof"))
        schema = T.StructType([*leaves.schema.fields, *T._parse_datatype_string(f"proof {_PROOF}").fields])
        higher = (leaves.groupBy("tree", "block").cogroup(logs.join(above, ["tree", "block"]).groupBy("tree", "block"))
                  .applyInArrow(_extract, schema))
    return higher


def prove_rows(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Put all rows into one manifest and give each its proof.

    ``leaf`` names the column with the rows' digests (see :func:`row_digest`), ``group`` the one that
    names their tree and ``order`` the one that sorts a tree's leaves; nulls come first in both. Returns
    the rows with ``subroot``, ``root`` and ``proof``, which replace columns of these names. A
    proof lists, level by level from the leaf to the root, the digests before and after the node in
    its run; a node alone in its run has none. Rows equal in ``order`` are sorted by digest,
    so copies change places without changing any digest. An empty table gives an empty result.
    """
    checkpoint_root(rows.sparkSession)
    kept = [c for c in rows.columns if c not in ("proof", "subroot", "root")]
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _numbered(rows.select(named.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"),
                                   F.struct(*kept).alias("row")), ["key", "digest"])
    layers, subroots = _layers(leaves.drop("key"))
    upper, roots = _layers(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"),
                                                     F.col("top").alias("digest")), ["group"]))
    none = F.array().cast(_PROOF)
    ends = _proven(upper, roots.select("tree", none.alias("above"))).select(F.col("group").alias("tree"), F.col("proof").alias("above"))
    top = roots.first()
    ends = ends.checkpoint()
    # All subroots are equally far from the root, so what a proof has below that leads to the subroot.
    steps = ends.select(F.size("above")).first()
    lower = F.slice("proof", 1, F.size("proof") - F.lit(steps[0] if steps else 0))
    return (_proven(layers, ends).select("row.*", folded(F.col("digest"), lower).alias("subroot"),
                                         F.lit(top.top if top else None).cast("string").alias("root"), "proof"))
