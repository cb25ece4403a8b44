"""Near-duplicate documents by an LSH forest over MinHash signatures.

Similarity is the Jaccard index of the documents' sets of word shingles.

1. Each text becomes its set of distinct shingle hashes, a digest of that set
   and a MinHash signature. Documents with equal sets are one node from here on.
2. The forest keeps the nodes in several sorted orders, each by other signature
   values. In each order a node's neighbours are those with the longest common
   prefix; near copies meet there. Nodes that share the first values form a
   bucket. In a small bucket all pairs are neighbours, and candidates.
3. Candidates are compared on their full shingle sets.
4. Where a region is crowded, a few neighbours are not enough. Documents of crowded buckets are
   joined exactly (:mod:`tradeflow.llm.jaccard_join`).
5. Groups are the connected components of the confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.text import chunks, distinct_shingles, mix, small_batches
from tradeflow.llm.components import connected_components
from tradeflow.llm.jaccard_join import sent, similar_groups
from tradeflow.session import checkpoint_root

#: The forest: sorted orders, signature values an order sorts by, values that candidates share at least.
#: A pair of similarity 0.8 shares the first three values of an order with probability 0.51, so all
#: 20 orders miss it with probability 6e-7.
ORDERS, DEPTH, SHARED = 20, 6, 3
#: Neighbours before it that a node is paired with in each order. A bucket with more nodes than that and one is crowded.
REACH = 4
_FACTORS = np.random.default_rng(7_041_776).integers(1, 2**62, ORDERS * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signatures(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values of 16 bits, one row a set; rows of empty sets are meaningless."""
    out = np.zeros((len(bounds) - 1, len(_FACTORS)), dtype=">u2")
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        starts = bounds[:-1][filled]
        for i, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(value * factor, starts)
            out[filled, i] = mix(least) >> np.uint64(48)
    return out


def _sketch(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, blobs in chunks(batch.column(1).to_pylist()):
                value, bounds = distinct_shingles(blobs, k)
                size = np.diff(bounds)
                # Two sums of spread hashes tell sets apart as a 128-bit digest.
                filled = np.flatnonzero(size)
                digest = np.zeros((2, len(blobs)), dtype=np.uint64)
                for row, factor in enumerate(_FACTORS[:2]):
                    if len(filled):
                        digest[row, filled] = np.add.reduceat(mix(value * factor), bounds[:-1][filled])
                rows = _signatures(value, bounds)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(blobs)), pa.array(size.astype(np.int64)),
                     *(pa.array(d.view(np.int64)) for d in digest),
                     pa.array([r.tobytes() for r in rows], pa.binary())],
                    ["doc_id", "n_shingles", "digest_a", "digest_b", "signature"])
    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each node with those shortly before it in the order that share its first signature values."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        tree, node = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("tree", "node"))
        label = np.frombuffer(b"".join(batch.column("label").to_pylist()), np.uint8).reshape(len(tree), 2 * DEPTH)
        if held:
            tree, label, node = (np.concatenate(x) for x in zip(held, (tree, label, node)))
        old = len(held[0]) if held else 0
        for back in range(1, min(REACH, len(tree) - 1) + 1):
            now = np.arange(max(back, old), len(tree))
            now = now[(tree[now] == tree[now - back]) & (label[now, :2 * SHARED] == label[now - back, :2 * SHARED]).all(axis=1)]
            a, b = np.sort([node[now], node[now - back]], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        held = tree[-REACH:], label[-REACH:], node[-REACH:]


def _sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, blobs in chunks(batch.column(1).to_pylist()):
                value, bounds = distinct_shingles(blobs, k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(blobs)),
                     pa.array([value[x:y].tobytes() for x, y in zip(bounds[:-1], bounds[1:])], pa.binary())],
                    ["node", "shingles"])
    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    shared = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard index of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are ignored. Returns
    ``doc_id, n_shingles, component_id, kept``: the size of the document's set, the smallest id
    that a chain of links reaches (its own included), and whether that is the document itself.
    Words are split at ASCII white space and A-Z count as a-z. A text with fewer words than a
    shingle is one shingle. Null, empty and blank texts have none and are linked with nothing.
    Rows that repeat a ``doc_id`` come back as they are, each with its own set size, in one group
    if their texts are similar. Rows without ``doc_id`` are left out; they can't be named.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    small_batches(spark)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sketches = docs.mapInArrow(_sketch(shingle_words), "doc_id long, n_shingles long, digest_a long, digest_b long, "
                                                       "signature binary").checkpoint()
    filled = sketches.where("n_shingles > 0")
    digest = ["digest_a", "digest_b"]
    nodes = filled.groupBy(*digest).agg(F.min("doc_id").alias("node"), F.min("signature").alias("signature"),
                                        F.count("*").alias("copies")).checkpoint()
    label = F.expr(f"transform(sequence(0, {ORDERS - 1}), i -> substring(signature, i * {2 * DEPTH} + 1, {2 * DEPTH}))")
    forest = nodes.select(F.posexplode(label).alias("tree", "label"), "node").withColumn("key", F.substring("label", 1, 2 * SHARED))
    bucket = ["tree", "key"]
    crowded = forest.groupBy(*bucket).agg(F.count("*").alias("crowd")).where(F.col("crowd") > REACH + 1).select(*bucket).checkpoint()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    pairs = (forest.join(sent(crowded), bucket, "left_anti").repartitionByRange(parts, *bucket)
             .sortWithinPartitions("tree", "label", "node").select("tree", "label", "node")
             .mapInArrow(_neighbours, "a long, b long").where("a <> b").distinct().checkpoint())

    # A node may stand for several rows with its id only if their texts differ; any of them may represent it then.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    sets = docs.join(sent(wanted), "doc_id", "left_semi").mapInArrow(_sets(shingle_words), "node long, shingles binary").checkpoint()
    first, second = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    links = (pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b")
             .mapInArrow(_confirm(percent), "a long, b long").checkpoint())

    close = forest.join(sent(crowded), bucket, "left_semi").select(F.col("node").alias("doc_id")).distinct().checkpoint()
    if not close.isEmpty():
        found = similar_groups(docs.join(sent(close), "doc_id", "left_semi"), shingle_words, percent)
        links = links.union(found.where("doc_id <> component_id").select("component_id", "doc_id"))
    groups = connected_components(links)

    linked = (nodes.join(groups, "node", "left").where("copies > 1 or component < node")
              .select(*digest, F.coalesce("component", "node").alias("component")))
    return (sketches.join(linked, digest, "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).alias("component"))
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
