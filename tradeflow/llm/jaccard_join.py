"""Exact similarity join of documents on their sets of word shingles.

Two documents are linked when the Jaccard index of their sets reaches a threshold.

1. Equal sets become one node.
2. Each node is entered under the rarest fifth of its shingles (at a threshold of 0.8). Two
   similar sets share one of these, whatever order "rarest" stands for, as long as it is the
   same for all. So the order need not be exact: a list of bounded size names shingles that were
   seen often, and they come last. All nodes under one shingle form a tile.
3. In a tile, nodes are sorted by the size of their sets, and each is compared with those in the band of
   sizes that it can be similar to. A signature of ``BITS`` bits holds the parity of the shingles
   that hash to each bit. Bits that differ between two signatures bound the shared shingles from above.
   Large sets have a wider signature too, which is compared once a pair is found.
4. Pairs within the bound are checked on the sorted arrays of all their shingles.

Groups of thousands of near copies would make millions of pairs. So the nodes of a tile are
first compared with its most central one only. After that only nodes of different groups
still need to be compared, and all of these are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.llm.text import chunks, distinct_shingles, mix, small_batches
from tradeflow.session import checkpoint_root

#: Bits of a node's signature, and of the wider one of a large set at most.
BITS, WIDEST = 1024, 2**17
#: Frequent shingles on the list, at most, and how often one must have been seen to get there.
#: What is not listed makes larger tiles, but never changes the result.
FREQUENT, SEEN = 2**18, 50
#: Shingles among which a task looks for repeated ones at a time.
SPAN = 2**21
#: Nodes in a block of a tile. Larger tiles are cut, and each two blocks meet in a task.
BLOCK = 4096
#: Rows of ids that are sent to every task. More are joined by a shuffle.
SENT_ROWS = 2**19
#: Shingles that are compared with one central set in a task, about.
SHARE = 2**21
_ROWS, _BYTES = 2**15, 2**23
_SPREAD = np.random.default_rng(52_110_871).integers(1, 2**62, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _digests(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two sums of spread hashes for each set, which tell sets apart as a 128-bit digest."""
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((2, len(bounds) - 1), dtype=np.uint64)
    for row, factor in enumerate(_SPREAD):
        if len(filled):
            out[row, filled] = np.add.reduceat(mix(value * factor), bounds[:-1][filled])
    return out


def _surveyed(k: int):
    """Size and digest of each text's set; without ``doc_id``, shingles that several different texts of a task share."""
    names = ["doc_id", "n_shingles", "digest_a", "digest_b"]

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        value, n = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
        value, n = value[n > 1], n[n > 1]
        none = pa.nulls(len(n), pa.int64())
        return pa.RecordBatch.from_arrays([none, pa.array(n), pa.array(value.view(np.int64)), none], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, known = [], 0, set()
        for batch in batches:
            for first, blobs in chunks(batch.column(1).to_pylist()):
                value, bounds = distinct_shingles(blobs, k)
                digest = _digests(value, bounds)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(blobs)), pa.array(np.diff(bounds).astype(np.int64)),
                                                  *(pa.array(d.view(np.int64)) for d in digest)], names)
                new = np.array([not (d in known or known.add(d)) for d in digest[0].tolist()], bool)
                held.append(value[np.repeat(new, np.diff(bounds))])
                size += len(held[-1])
                if size > SPAN:
                    yield repeated(held)
                    held, size, known = [], 0, set()
        yield repeated(held)
    return run


def _parity(value: np.ndarray, width: int) -> bytes:
    return np.packbits((np.bincount((value % np.uint64(width)).astype(np.int64), minlength=width) % 2).astype(bool)).tobytes()


def _described(k: int, percent: int, frequent):
    """Rarest shingles and signatures of each text's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = frequent.value
        for batch in batches:
            for first, blobs in chunks(batch.column(1).to_pylist()):
                value, bounds = distinct_shingles(blobs, k)
                size = np.diff(bounds)
                doc = np.repeat(np.arange(len(blobs)), size)
                order = np.lexsort((value, np.isin(value, listed), doc))
                # Similar sets share at least ceil(size * percent / 100) shingles, so one of all others plus one.
                rare = np.where(size > 0, size + (-percent * size // 100) + 1, 0)
                head = value[order][np.arange(len(value)) - bounds[doc] < rare[doc]]
                sets = [value[x:y] for x, y in zip(bounds[:-1], bounds[1:])]
                wide = [_parity(v, min(1 << (len(v) - 1).bit_length(), WIDEST)) if len(v) > BITS else b"" for v in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(blobs)), pa.array(_digests(value, bounds)[0].view(np.int64)), pa.array(size.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare)).astype(np.int32)), pa.array(head.view(np.int64))),
                     pa.array([_parity(v, BITS) for v in sets], pa.binary()), pa.array(wide, pa.binary())],
                    ["node", "digest_a", "size", "rare", "bits", "wide"])
    return run


def _signature(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BITS // 64)


def _within(x: np.ndarray, y: np.ndarray, size_x: np.ndarray, size_y: np.ndarray, percent: int) -> np.ndarray:
    """Whether so many differing bits still allow the sets to be similar: each takes a shingle that only one set has."""
    differ = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
    return differ * (100 + percent) <= (size_x + size_y) * (100 - percent)


def _bounded(percent: int):
    def fits(x: bytes, y: bytes, size: int) -> bool:
        """The same bound by the wider signatures; the wider of two is folded to the other's width."""
        if not (x and y):
            return True
        x, y = sorted((np.frombuffer(v, np.uint64) for v in (x, y)), key=len)
        differ = int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)))).sum())
        return differ * (100 + percent) <= size * (100 - percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = [batch.column(c).to_numpy() for c in ("size_a", "size_b")]
            close = 100 * np.minimum(*size) >= percent * np.maximum(*size)
            close &= _within(_signature(batch.column("bits_a")), _signature(batch.column("bits_b")), *size, percent)
            batch, total = batch.filter(pa.array(close)), sum(size)[close].tolist()
            wide = zip(*(batch.column(c).to_pylist() for c in ("wide_a", "wide_b")), total)
            yield batch.select(["a", "b", "times", "size_b"]).filter(pa.array([fits(*w) for w in wide], pa.bool_()))
    return run


def _tile_pairs(percent: int):
    """Pairs of different groups within the bounds, from rows sorted by tile and size."""
    def pairs(rows: pa.Table) -> pa.RecordBatch:
        tile, i, j, own, size, node, group = (rows.column(c).to_numpy() for c in ("token", "i", "j", "own", "size", "node", "component"))
        bits = _signature(rows.column("bits"))
        found = [np.empty((2, 0), np.int64)]
        now, back = np.arange(1, len(tile)), 1
        while len(now):
            then = now - back
            # Whoever is out of its tile or band here has no partner further back either.
            near = (tile[now] == tile[then]) & (i[now] == i[then]) & (j[now] == j[then]) & (100 * size[then] >= percent * size[now])
            now, then = now[near], then[near]
            # Two nodes of one block meet where the block meets itself.
            ask = (group[now] != group[then]) & ((own[now] == own[then]) == (i[now] == j[now]))
            x, y = now[ask], then[ask]
            close = _within(bits[x], bits[y], size[x], size[y], percent)
            found.append(np.sort([node[x[close]], node[y[close]]], axis=0))
            back += 1
            now = now[now >= back]
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows < _ROWS:
                continue
            table = pa.Table.from_batches(held)
            key = np.stack([table.column(c).to_numpy() for c in ("token", "i", "j")])
            # The last tile may go on in the next batch.
            cut = int(np.flatnonzero((key != key[:, -1:]).any(axis=0))[-1:].sum() + 1) if (key != key[:, -1:]).any() else 0
            if cut:
                yield pairs(table.slice(0, cut))
            held, rows = table.slice(cut).to_batches(), table.num_rows - cut
        if held:
            yield pairs(pa.Table.from_batches(held))
    return run


def _sets(k: int):
    """The set of each text, once for each central node that it is to be compared with."""
    names = ["centre", "part", "node", "shingles"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            roles = batch.column(2).to_pylist()
            for first, blobs in chunks(batch.column(1).to_pylist()):
                value, bounds = distinct_shingles(blobs, k)
                for at, x, y in zip(range(first, first + len(blobs)), bounds[:-1], bounds[1:]):
                    shingles, node = value[x:y].tobytes(), batch.column(0)[at].as_py()
                    for role in roles[at]:
                        rows.append((role["centre"], role["part"], node, shingles))
                        size += len(shingles)
                        if size > _BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
    return run


def _similar(percent: int):
    """Compare each set with the central one, which comes first in its part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple = (None, None, [])
        for batch in batches:
            found = []
            for centre, part, node, shingles in zip(*(batch.column(c).to_pylist() for c in ("centre", "part", "node", "shingles"))):
                own = np.frombuffer(shingles, np.uint64)
                if held[:2] != (centre, part):
                    held = centre, part, []
                if node == centre:
                    # Rows that repeat an id may bring several texts.
                    held[2].append(own)
                    continue
                for other in held[2]:
                    x, y = sorted((own, other), key=len)
                    shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                    if 100 * shared >= percent * (len(x) + len(y) - shared):
                        found.append((centre, node))
                        break
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def sent(rows: DataFrame) -> DataFrame:
    """Written rows, to be sent to every task if they are few."""
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard index of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are ignored. Returns
    ``doc_id, n_shingles, component_id``: the size of the document's set and the smallest id that a
    chain of links reaches, its own included. Words are split at ASCII white space and A-Z count as
    a-z. A text with fewer words than a shingle is one shingle. Null, empty and blank texts have
    none and are linked with nothing. Rows that repeat a ``doc_id`` come back as they are, each in the
    group of its own text. Rows without ``doc_id`` are left out; they can't be named. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    small_batches(spark)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    survey = docs.mapInArrow(_surveyed(shingle_words), "doc_id long, n_shingles long, digest_a long, digest_b long").checkpoint()
    often = (survey.where("doc_id is null").groupBy("digest_a").agg(F.sum("n_shingles").alias("n")).where(F.col("n") >= SEEN)
             .orderBy(F.desc("n"), "digest_a").limit(FREQUENT).select("digest_a"))
    frequent = spark.sparkContext.broadcast(np.sort(np.array([r[0] for r in often.collect()], np.int64).view(np.uint64)))
    sized = survey.where("doc_id is not null")
    digest = ["digest_a", "digest_b"]
    nodes = sized.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    copied = (sized.join(nodes.where("copies > 1"), digest).where("doc_id <> node")
              .select(F.col("doc_id").alias("node"), "digest_a").distinct().checkpoint())
    sketches = (docs.mapInArrow(_described(shingle_words, percent, frequent),
                                "node long, digest_a long, size long, rare array<long>, bits binary, wide binary")
                .where("size > 0").join(sent(copied), ["node", "digest_a"], "left_anti").drop("digest_a").checkpoint())
    # One shuffle serves both the count and the join.
    entries = sketches.select("node", F.explode("rare").alias("token")).repartition("token")
    shared = entries.join(entries.groupBy("token").agg(F.count("*").alias("crowd")).where("crowd > 1"), "token").checkpoint()

    def bounded(pairs: DataFrame) -> DataFrame:
        """The pairs that their signatures allow to be similar."""
        a, b = (sketches.select(F.col("node").alias(c), *(F.col(x).alias(f"{x}_{c}") for x in ("size", "bits", "wide"))) for c in "ab")
        return (pairs.join(a, "a").join(b, "b").select("a", "b", "times", "size_a", "size_b", "bits_a", "bits_b", "wide_a", "wide_b")
                .mapInArrow(_bounded(percent), "a long, b long, times long, size_b long").distinct().checkpoint())

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The similar ones among pairs of ``a`` and ``b``. Each set travels to the central one of its pair, ``a``."""
        parts = pairs.groupBy("a").agg(F.ceil(F.sum("size_b") / SHARE).alias("parts"))
        members = pairs.join(parts, "a").select(F.col("b").alias("doc_id"), F.col("a").alias("centre"), F.expr("pmod(xxhash64(b), parts)").alias("part"))
        centres = parts.select(F.col("a").alias("doc_id"), F.col("a").alias("centre"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
        roles = members.union(centres).groupBy("doc_id").agg(F.collect_list(F.struct("centre", "part")).alias("roles")).checkpoint()
        return (docs.join(sent(roles), "doc_id").select("doc_id", "text", "roles")
                .mapInArrow(_sets(shingle_words), "centre long, part long, node long, shingles binary")
                .repartition("centre", "part").sortWithinPartitions("centre", "part", F.col("node") != F.col("centre"))
                .mapInArrow(_similar(percent), "a long, b long").checkpoint())

    # The node that meets most others in its tiles is the most central one.
    met = shared.groupBy("node").agg(F.sum("crowd").alias("met"))
    centres = shared.join(met, "node").groupBy("token").agg(F.max(F.struct("met", "node")).alias("best")).select("token", "best.node")
    star = bounded(shared.select("token", F.col("node").alias("b")).join(centres.withColumnRenamed("node", "a"), "token").where("a <> b")
                   .groupBy("a", "b").agg(F.count("*").alias("times")))
    best = star.groupBy("b").agg(F.max(F.struct("times", "a", "size_b")).alias("best")).select("best.a", "b", "best.size_b").checkpoint()

    def across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """The pairs whose nodes are still in different groups."""
        a, b = (groups.select(F.col("node").alias(c), F.col("component").alias(f"group_{c}")) for c in "ab")
        return pairs.join(a, "a", "left").join(b, "b", "left").where("coalesce(group_a, a) <> coalesce(group_b, b)").select("a", "b", "size_b")

    def joined(links: DataFrame, groups: DataFrame) -> DataFrame:
        return connected_components(links.union(groups.where("node <> component").select("component", "node")))

    groups = connected_components(confirmed(best))
    groups = joined(confirmed(across(star.join(best, ["a", "b"], "left_anti"), groups).checkpoint()), groups)

    placed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (placed.groupBy("token").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least < most").select("token"))
    tiles = (placed.join(mixed, "token").join(sketches.select("node", "size", "bits"), "node")
             .withColumn("parts", F.ceil(F.col("crowd") / BLOCK)).withColumn("own", F.expr("pmod(xxhash64(node), parts)"))
             .withColumn("met", F.explode(F.expr("sequence(0L, parts - 1)")))
             .select("token", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"), "own", "size", "node", "component", "bits"))
    rest = (tiles.repartition("token", "i", "j").sortWithinPartitions("token", "i", "j", "size")
            .mapInArrow(_tile_pairs(percent), "a long, b long").distinct().withColumn("times", F.lit(1).cast("long")))
    groups = joined(confirmed(bounded(rest)), groups)

    linked = (nodes.join(groups, "node", "left").where("copies > 1 or component < node")
              .select(*digest, F.coalesce("component", "node").alias("component_id")))
    return (sized.join(linked, digest, "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component_id"))
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))
