"""Find benchmark items inside documents, also when words were added, dropped or changed.

1. Both sides become sequences of word hashes. A document that holds an item with at most one word
   in five edited shares runs of three words with it. Where there are enough of them, each places a
   window of the item's length on the document.
2. Windows and items are embedded by a CGK random walk: a reader steps through the sequence, and at
   each step random bits, fixed for the step and the word, say whether it moves on. Few edits in
   the sequence then mean few differences, place by place, in the two walks.
3. Locality-sensitive hashing samples a few places of the walks, repeated with other walks and
   places; a window goes on if any sample equals the item's.
4. The edit distance of the item to the best matching part of the text decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.text import Words, chunks, mix, small_batches

RUN = 3
#: Repetitions of the hashing, places sampled in each, and steps between them. Measured on texts with one word
#: in five edited, at least one repetition agrees for 99.9 % of them, and for 0.8 % of unrelated texts.
REPEATS, PLACES, APART = 24, 2, 4
#: Items sent to the workers at once; larger benchmarks take several passes.
BLOCK_ITEMS = 20_000


class Benchmark:
    """Word hashes of some items, their runs of three words and their hashed walks."""

    def __init__(self, ids: list[int], texts: list[str | None], edits_percent: int):
        self.words: list[np.ndarray] = []
        for _, blobs in chunks([t.lower() for t in texts]):
            w = Words(blobs)
            self.words += [w.hash[a:b].copy() for a, b in zip(w.first[:-1], w.first[1:])]
        self.ids = np.array(ids, np.int64)
        self.size = np.array([len(w) for w in self.words], np.int64)
        # Items under six words count only if unchanged: an edit can leave no run of three words.
        self.edits = np.where(self.size < 6, 0, self.size * edits_percent // 100)
        runs = [_runs(w) for w in self.words]
        value = np.concatenate([np.empty(0, np.uint64), *runs])
        item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(r)) for r in runs)])
        order = np.argsort(value, kind="stable")
        self.run, self.run_item, self.run_place = value[order], item[order], place[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.run >> np.uint64(44)).astype(np.int64)] = True
        self.hashed = _walk_hashes(self.words, self.size)


def _runs(words: np.ndarray) -> np.ndarray:
    n = max(0, len(words) - RUN + 1)
    return mix(words[:n] + words[1:n + 1] * np.uint64(3) + words[2:n + 2] * np.uint64(5)) if n else np.empty(0, np.uint64)


def _walk_hashes(sequences: list[np.ndarray], size: np.ndarray) -> np.ndarray:
    """Hashes of sampled places of each sequence's walks, one column a repetition.

    Only the first n steps of a walk over an item of n words are sampled: they never pass its end, where all
    texts look alike. Which of them depends on n only, so a window is sampled like its item.
    """
    out = np.zeros((len(sequences), REPEATS), np.uint64)
    if not len(sequences):
        return out
    start = np.zeros(len(sequences) + 1, np.int64)
    np.cumsum([len(s) for s in sequences], out=start[1:])
    flat = np.concatenate([*sequences, np.zeros(1, np.uint64)])
    own, last = np.diff(start), np.maximum(size - 1, 0)
    room = np.maximum(size - APART * (PLACES - 1), 1).astype(np.uint64)
    for repeat in range(REPEATS):
        seed = mix(np.array([repeat * 1_000 + 17], np.uint64))[0]
        first = (mix(size.astype(np.uint64) + seed + np.uint64(1)) % room).astype(np.int64)
        wanted = [np.minimum(first + APART * p, last) for p in range(PLACES)]
        at = np.zeros(len(sequences), np.int64)
        for step in range(int(max(map(np.max, wanted))) + 1):
            # Past its end a sequence reads as zeros.
            word = np.where(at < own, flat[np.minimum(start[:-1] + at, len(flat) - 1)], np.uint64(0))
            for p, place in enumerate(wanted):
                hit = place == step
                out[hit, repeat] += mix(word[hit] + np.uint64(p)) * np.uint64(2 * p + 1)
            at += (mix(word + seed + np.uint64(step)) & np.uint64(1)).astype(np.int64)
    return out


def _distance_within(item: np.ndarray, text: np.ndarray, most: int) -> int | None:
    """Edits, in words, between the item and the part of the text that is nearest to it; None if over ``most``."""
    row = np.arange(len(item) + 1)
    steps = np.arange(len(item) + 1)
    best = row[-1]
    for word in text:
        new = np.empty_like(row)
        new[0] = 0
        new[1:] = np.minimum(row[:-1] + (item != word), row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
        best = min(best, row[-1])
    return int(best) if best <= most else None


class _Windows:
    """Windows of documents that may hold an item, gathered over many texts and checked together."""

    def __init__(self, bench: Benchmark):
        self.bench, self.held = bench, []

    def add(self, words: Words, ids: list) -> None:
        bench, n = self.bench, len(words.hash) - RUN + 1
        if n <= 0 or not len(bench.run):
            return
        run = _runs(words.hash)
        maybe = np.flatnonzero(bench.seen[(run >> np.uint64(44)).astype(np.int64)])
        low = np.searchsorted(bench.run, run[maybe])
        same = ((bench.run[np.minimum(low, len(bench.run) - 1)] == run[maybe])
                & (words.doc[maybe] == words.doc[maybe + RUN - 1]))
        seen, low = maybe[same], low[same]
        count = np.searchsorted(bench.run, run[seen], "right") - low
        at = np.repeat(seen, count)
        entry = np.repeat(low, count) + np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        item, doc = bench.run_item[entry], words.doc[at]
        # An edit takes away three runs at most, so a match shares at least this many with its item.
        _, pair, shared = np.unique(doc * len(bench.ids) + item, return_inverse=True, return_counts=True)
        enough = shared[pair] >= np.maximum(bench.size[item] - RUN + 1 - RUN * bench.edits[item], 1)
        at, entry, item, doc = at[enough], entry[enough], item[enough], doc[enough]
        start = np.clip(at - bench.run_place[entry], words.first[doc], words.first[doc + 1])
        for d, i, s in np.unique(np.stack([doc, item, start], axis=1), axis=0).tolist():
            first, last, slack = int(words.first[d]), int(words.first[d + 1]), int(bench.edits[i])
            a, b = max(s - slack, first), min(s + int(bench.size[i]) + slack, last)
            self.held.append((ids[d], i, s - first, s - a, words.hash[a:b].copy()))

    def matches(self) -> list[tuple[int, int, int, int, int]]:
        """Document, item, edits, the item's words and place of the held windows that match; then none is held."""
        held, bench, out = self.held, self.bench, []
        self.held = []
        item = np.array([h[1] for h in held], np.int64)
        size = bench.size[item]
        hashed = _walk_hashes([h[4][h[3]:h[3] + n] for h, n in zip(held, size.tolist())], size)
        exact: set[tuple[int, int]] = set()
        for k in np.flatnonzero((hashed == bench.hashed[item]).any(axis=1)):
            doc, i, place, _, text = held[k]
            if (doc, i) in exact:
                continue
            edits = _distance_within(bench.words[i], text, int(bench.edits[i]))
            if edits is not None:
                if not edits:
                    exact.add((doc, i))
                out.append((doc, int(bench.ids[i]), edits, int(bench.size[i]), place))
        return out


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edits_percent: int = 20) -> DataFrame:
    """Pairs of documents and the benchmark items they hold.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored. Returns ``doc_id, item_id, edits, n_words, place``: words of the item to insert,
    delete or replace, at most ``edits_percent`` of its ``n_words``, and where in the document, in
    words, the closest match begins, within the number of edits. Words are split at ASCII white space; case does
    not matter. Rows without an id or text match nothing, nor do items under three words.

    The items are sent to the workers in blocks of ``BLOCK_ITEMS``; each block reads the documents once.
    """
    spark = docs.sparkSession
    small_batches(spark)
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    items = (benchmark.where("item_id is not null and text is not null")
             .select(F.col("item_id").cast("long").alias("item_id"), "text").distinct().orderBy("item_id", "text"))
    schema = "doc_id long, item_id long, edits long, n_words long, place long"
    found, block = None, []

    def batch_of(rows: list) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          ["doc_id", "item_id", "edits", "n_words", "place"])

    def search(rows: list) -> DataFrame:
        held = spark.sparkContext.broadcast(Benchmark([r.item_id for r in rows], [r.text for r in rows], edits_percent))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = _Windows(held.value)
            for batch in batches:
                ids = batch.column(0).to_pylist()
                for first, blobs in chunks([t.lower() for t in batch.column(1).to_pylist()]):
                    windows.add(Words(blobs), ids[first:first + len(blobs)])
                    if len(windows.held) > 20_000:
                        yield batch_of(windows.matches())
            yield batch_of(windows.matches())
        return docs.mapInArrow(run, schema)

    for row in items.toLocalIterator():
        block.append(row)
        if len(block) == BLOCK_ITEMS:
            found = search(block) if found is None else found.union(search(block))
            block = []
    if block or found is None:
        found = search(block) if found is None else found.union(search(block))
    best = F.min(F.struct("edits", "place", "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.edits", "best.n_words", "best.place")
