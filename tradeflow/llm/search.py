"""Exact top-k search by BM25 over an inverted index in shards, with block-max pruning.

The index has one row a shard of a few thousand documents: a term's postings are document numbers
and frequencies. Scores use the number of documents, their average length and the terms' document
frequencies of the whole corpus, so the shards' results merge exactly.

Queries are answered in blocks. Each task visits its shards one after another and keeps the best k
results of every query. Within a shard, documents lie in runs of similar ones, and so do the queries
of a block in groups. For each run and query, the terms' largest contributions in the run bound the
score there, as in block-max WAND. Runs whose bound is below the query's k-th best score so far are
skipped; the others are scored in full, by the terms that both the run and the group have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.text import Words, chunks, small_batches
from tradeflow.session import checkpoint_root

K1, B = 1.2, 0.75
SHARD_DOCUMENTS, SHARD_POSTINGS = 4096, 2_000_000
RUN_DOCUMENTS = 512
#: Texts are compared by so many common terms and put into so many kinds, to lie next to similar ones.
LIKENESS_TERMS, KINDS = 256, 16
#: Terms in more than one of so many documents are scored as a matrix, the rarer ones by posting.
COMMON = 32
QUERY_BLOCK, BLOCK_TERMS = 4096, 4_000_000
#: Queries of a block that are scored at once, and about how many of their rare terms' postings.
QUERY_GROUP, GROUP_POSTINGS = 256, 4_000_000
_INDEX = ("ids binary, lengths binary, terms binary, starts binary, documents binary, frequencies binary, "
          "n_documents long, n_words long")


def _terms(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Id, length, distinct terms and their frequencies of each text."""
    ids = batch.column(0).to_pylist()
    for first, blobs in chunks(batch.column(1).to_pylist()):
        w = Words(blobs)
        for i, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
            yield ids[first + i], b - a, *np.unique(w.hash[a:b], return_counts=True)


def _alike(starts: np.ndarray, number: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """An order of texts in which those with the same common terms lie together, shorter ones first.

    ``number`` has the texts of each term, one term after another from ``starts`` on.
    """
    found = np.zeros((len(lengths), min(LIKENESS_TERMS, len(starts) - 1)))
    for column, t in enumerate(np.argsort(-np.diff(starts), kind="stable")[:LIKENESS_TERMS]):
        found[number[starts[t]:starts[t + 1]], column] = 1
    found /= np.maximum(np.sqrt(found.sum(axis=1, keepdims=True)), 1)
    # The first text of each kind is the one least like those before; then each kind moves to its middle.
    middle = found[:1]
    while len(middle) < min(KINDS, len(found)):
        middle = np.vstack([middle, found[(found @ middle.T).max(axis=1).argmin()]])
    for _ in range(4):
        kind = (found @ middle.T).argmax(axis=1)
        middle = (kind == np.arange(len(middle))[:, None]) @ found
        middle /= np.maximum(np.sqrt((middle ** 2).sum(axis=1, keepdims=True)), 1e-9)
    return np.lexsort((lengths, (found @ middle.T).argmax(axis=1)))


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, postings = [], 0

    def shard() -> pa.RecordBatch:
        term = np.concatenate([d[2] for d in held])
        number = np.repeat(np.arange(len(held)), [len(d[2]) for d in held])
        count = np.concatenate([d[3] for d in held]).astype(np.int32)
        order = np.argsort(term, kind="stable")
        terms, starts = np.unique(term[order], return_index=True)
        starts = np.append(starts, len(term))
        lengths = np.array([d[1] for d in held], np.int64)
        alike = _alike(starts, number[order], lengths)
        place = np.empty(len(held), np.int32)
        place[alike] = np.arange(len(held))
        parts = (np.array([d[0] for d in held], np.int64)[alike], lengths[alike], terms, starts, place[number[order]], count[order])
        return pa.RecordBatch.from_arrays(
            [*(pa.array([p.tobytes()], pa.binary()) for p in parts), pa.array([len(held)]), pa.array([int(lengths.sum())])],
            [c.split()[0] for c in _INDEX.split(", ")])

    for batch in batches:
        for doc in _terms(batch):
            held.append(doc)
            postings += len(doc[2])
            if len(held) >= SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
                yield shard()
                held, postings = [], 0
    if held:
        yield shard()


def build_index(docs: DataFrame) -> DataFrame:
    """The inverted index of ``doc_id, text``, a row a shard, written to the shared checkpoint folder.

    Words are split at ASCII white space and A-Z count as a-z. Null and empty texts are indexed
    without words. Rows without ``doc_id`` are left out.
    """
    checkpoint_root(docs.sparkSession)
    small_batches(docs.sparkSession)
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_build, _INDEX).checkpoint()


def _shard_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for terms, starts in zip(batch.column(0), batch.column(1)):
            terms, starts = np.frombuffer(terms.as_buffer(), np.int64), np.frombuffer(starts.as_buffer(), np.int64)
            for at in range(0, len(terms), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(terms[at:at + 100_000]), pa.array(np.diff(starts[at:at + 100_001]))],
                                                 ["term", "n"])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query, _, terms, _ in _terms(batch):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), query)), pa.array(terms.view(np.int64))], ["query_id", "term"])


class _Best:
    """The k best results of each query so far; equal scores rank by document id."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.zeros(queries)
        self.query, self.doc, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        query, doc, score = (np.concatenate(x) for x in ((self.query, query), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.k
        self.query, self.doc, self.score = query[keep], doc[keep], score[keep]
        last = rank[keep] == self.k - 1
        self.least[self.query[last]] = self.score[last]


def _block(ids: tuple, terms: tuple, weights: tuple) -> tuple[np.ndarray, ...]:
    """Queries in an order that keeps similar ones together: ids, bounds, terms, each query's places in the terms, weights."""
    size = np.array([len(t) for t in terms])
    term, first, place = np.unique(np.concatenate(terms).view(np.uint64), return_index=True, return_inverse=True)
    by_term = np.argsort(place, kind="stable")
    starts = np.append(0, np.cumsum(np.bincount(place)))
    order = _alike(starts, np.repeat(np.arange(len(ids)), size)[by_term], size)
    begin = np.cumsum(size) - size
    places = place[np.repeat(begin[order], size[order]) + _count_up(size[order])]
    return np.array(ids, np.int64)[order], np.append(0, np.cumsum(size[order])), term, places, np.concatenate(weights)[first]


def _search(held, k: int, average: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, *queries = held.value
        best = [_Best(min(QUERY_GROUP, len(ids) - first), k) for first in range(0, len(ids), QUERY_GROUP)]
        for batch in batches:
            for row in range(batch.num_rows):
                kinds = (np.int64, np.int64, np.uint64, np.int64, np.int32, np.int32)
                docs, lengths, terms, starts, number, count = (
                    np.frombuffer(batch.column(i)[row].as_buffer(), kind) for i, kind in enumerate(kinds))
                _search_shard(best, queries, docs, lengths / average, terms, starts, number, count)
        for i, found in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(ids[i * QUERY_GROUP + found.query]), pa.array(found.doc), pa.array(found.score)],
                                             ["query_id", "doc_id", "score"])
    return run


def _search_shard(best: list[_Best], queries, docs, length, terms, starts, number, count) -> None:
    edge, term, of_query, weight = queries
    place = np.minimum(np.searchsorted(terms, term), max(len(terms) - 1, 0))
    here = terms[place] == term if len(terms) else np.zeros(len(term), bool)
    if not here.any():
        return
    n_docs = len(docs)
    impact = count * (K1 + 1) / (count + (K1 * (1 - B + B * length))[number])
    size = np.where(here, starts[place + 1] - starts[place], 0)
    # Common terms: a row each with their contributions to all documents.
    common = np.flatnonzero(size * COMMON > n_docs)
    matrix = np.zeros((len(common), n_docs))
    own = size[common]
    at = np.repeat(starts[place[common]], own) + _count_up(own)
    matrix[np.repeat(np.arange(len(common)), own), number[at]] = impact[at] * np.repeat(weight[common], own)
    edges = np.arange(0, n_docs, RUN_DOCUMENTS)
    largest = np.maximum.reduceat(matrix, edges, axis=1)
    column = np.full(len(term), -1)
    column[common] = np.arange(len(common))
    for i, group in enumerate(best):
        n_queries = len(group.least)
        bounds = edge[i * QUERY_GROUP:i * QUERY_GROUP + n_queries + 1]
        wanted, query = of_query[bounds[0]:bounds[-1]], np.repeat(np.arange(n_queries), np.diff(bounds))
        is_common = column[wanted] >= 0
        has = np.zeros((n_queries, len(common)))
        has[query[is_common], column[wanted[is_common]]] = 1
        rare = ~is_common & here[wanted]
        _search_runs(group, has, matrix, largest, edges, docs,
                     _rare_scores(query[rare], wanted[rare], n_queries, n_docs, size, starts[place], weight, number, impact))


def _rare_scores(query, term, n_queries, n_docs, size, starts, weight, number, impact) -> np.ndarray:
    """What the rare terms add to each query's score of each document."""
    score = np.zeros(n_queries * n_docs)
    parts = size[term].sum() // GROUP_POSTINGS + 1
    for query, term in zip(np.array_split(query, parts), np.array_split(term, parts)):
        n = size[term]
        at = np.repeat(starts[term], n) + _count_up(n)
        score += np.bincount(np.repeat(query * n_docs, n) + number[at], np.repeat(weight[term], n) * impact[at], len(score))
    return score.reshape(n_queries, n_docs)


def _search_runs(best: _Best, has, matrix, largest, edges, docs, rare) -> None:
    """Score a group of queries, run by run of documents."""
    bound = has @ largest + np.maximum.reduceat(rare, edges, axis=1)
    asked = has.any(axis=0)
    # The runs with the highest bounds come first, so that the others are more often skipped.
    for r in np.argsort(-bound.sum(axis=0)):
        open_queries = np.flatnonzero((bound[:, r] > 0) & (bound[:, r] * (1 + 1e-9) + 1e-9 >= best.least))
        if not len(open_queries):
            continue
        run = slice(edges[r], edges[r] + RUN_DOCUMENTS)
        used = np.flatnonzero(asked & (largest[:, r] > 0))
        score = has[np.ix_(open_queries, used)] @ matrix[used, run] + rare[open_queries, run]
        limit = np.maximum(best.least[open_queries] - 1e-9, 1e-9)
        # Where many documents pass, only the run's own best k can be among the results.
        many = np.flatnonzero((score >= limit[:, None]).sum(axis=1) > 2 * best.k)
        if len(many):
            limit[many] = np.partition(score[many], -best.k, axis=1)[:, -best.k] - 1e-9
        q, d = np.nonzero(score >= limit[:, None])
        # Equal texts must get equal scores, whatever the order of summation.
        best.add(open_queries[q], docs[run][d], np.round(score[q, d], 9))


def _count_up(size: np.ndarray) -> np.ndarray:
    """0..n-1 for each n, one after another."""
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents of the index for each query: ``query_id, rank, doc_id, score``.

    ``queries`` has ``query_id`` and ``text``; each distinct word of the text counts once. The score of a
    word is ln(1 + (N - n + 0.5) / (n + 0.5)) times its saturated frequency (k1 = 1.2, b = 0.75). Equal scores (to nine
    decimals) rank by ``doc_id``. Documents without any word of the query are no result, so a query
    may have fewer than k. Queries go to the workers in blocks of ``QUERY_BLOCK``, each a pass over the index.
    """
    spark = index.sparkSession
    total = index.agg(F.sum("n_documents"), F.sum("n_words")).first()
    n, words = total[0] or 0, total[1] or 0
    wanted = queries.where("query_id is not null and text is not null").select(F.col("query_id").cast("long"), "text")
    terms = wanted.mapInArrow(_query_terms, "query_id long, term long")
    frequency = index.select("terms", "starts").mapInArrow(_shard_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    weighted = (terms.join(frequency, "term").withColumn("weight", F.log1p((n - F.col("n") + 0.5) / (F.col("n") + 0.5)))
                .groupBy("query_id").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")).checkpoint())
    # As many tasks as can run at once: each keeps its own best results, and fewer tasks prune more.
    shards = index.coalesce(max(2 * spark.sparkContext.defaultParallelism, 1))
    results = None

    def answer(block: list) -> DataFrame:
        held = spark.sparkContext.broadcast(_block(*zip(*block)))
        return shards.mapInArrow(_search(held, k, max(words / max(n, 1), 1e-9)), "query_id long, doc_id long, score double")

    block, size = [], 0
    for row in weighted.toLocalIterator():
        block.append((row.query_id, np.array(row.terms, np.int64), np.array(row.weights)))
        size += len(row.terms)
        if len(block) == QUERY_BLOCK or size >= BLOCK_TERMS:
            results = answer(block) if results is None else results.union(answer(block))
            block, size = [], 0
    if block:
        results = answer(block) if results is None else results.union(answer(block))
    if results is None:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
