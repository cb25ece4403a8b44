"""Vectorised word and shingle hashing of whole texts.

Texts are handled in chunks of bounded size, so the arrays stay small however
many rows a batch has; one text longer than a chunk is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 19
# White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_rng = np.random.default_rng(20_260_301)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]  # A-Z hash like a-z
_IS_WORD = np.ones(257, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones((2, 1), dtype=np.uint64)


def small_batches(spark) -> None:
    """Let Spark hand long texts to Python in batches of a few megabytes, for the rest of the session.

    By default a batch has 10,000 rows, which can be hundreds of megabytes of text for each task.
    A session that asks for smaller batches keeps its own setting.
    """
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= 1000:
        spark.conf.set(rows, "1000")
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits; one to one."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _power_tables(n: int) -> np.ndarray:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] > n:
        return _powers
    table = np.empty((2, n + 1), dtype=np.uint64)
    table[:, 0] = 1
    table[0, 1:], table[1, 1:] = np.uint64(_BASE), np.uint64(_INVERSE)
    table = np.multiply.accumulate(table, axis=1)
    if n <= 2 * CHUNK_BYTES:
        _powers = table
    return table


def chunks(texts: list, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Groups of consecutive texts as UTF-8 of at most ``limit`` bytes, with the first one's place."""
    first, size, out = 0, 0, []
    for i, text in enumerate(texts):
        blob = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if out and size + len(blob) > limit:
            yield first, out
            first, size, out = i, 0, []
        out.append(blob)
        size += len(blob) + 1
    if out:
        yield first, out


class Words:
    """The words of some texts: hash (case of A-Z ignored), text number, byte span in the text."""

    def __init__(self, blobs: list[bytes]):
        joined = b"\n".join(blobs) + b"\n"
        raw = np.frombuffer(joined, dtype=np.uint8)
        power = _power_tables(len(raw))
        total = np.empty(len(raw) + 1, dtype=np.uint64)
        total[0] = 0
        np.cumsum(_BYTE_CODE[raw] * power[0, :len(raw)], out=total[1:])
        inside = np.zeros(len(raw) + 1, dtype=np.int8)
        inside[1:] = _IS_WORD[raw]
        edge = np.diff(inside)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        self.hash = mix((total[end] - total[start]) * power[1, start])
        base = np.zeros(len(blobs) + 1, dtype=np.int64)
        np.cumsum([len(b) + 1 for b in blobs], out=base[1:])
        #: first word of each text, and one past the last word of all
        self.first = np.searchsorted(start, base)
        self.doc = np.repeat(np.arange(len(blobs)), np.diff(self.first))
        self.start, self.end = start - base[self.doc], end - base[self.doc]

    def shingles(self, k: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of k words and their text numbers.

        A text of 1 to k-1 words gives its whole sequence as one run if
        ``whole_if_short``, else none. Text numbers come in ascending order.
        """
        n = len(self.hash)
        runs = np.zeros(max(0, n - k + 1), dtype=np.uint64)
        for j in range(k):
            runs += self.hash[j:n - k + 1 + j] * _PLACE[j]
        own = self.doc[:len(runs)] == self.doc[k - 1:] if len(runs) else np.zeros(0, bool)
        at = np.flatnonzero(own)
        value, doc = mix(runs[at]), self.doc[at]
        if whole_if_short:
            counts = np.diff(self.first)
            short = np.flatnonzero((counts > 0) & (counts < k))
            if len(short):
                extra = np.array([np.sum(self.hash[self.first[d]:self.first[d + 1]] * _PLACE[:counts[d]],
                                         dtype=np.uint64) + np.uint64(counts[d]) for d in short],
                                 dtype=np.uint64)
                value, doc = np.concatenate([value, mix(extra)]), np.concatenate([doc, short])
                order = np.argsort(doc, kind="stable")
                value, doc = value[order], doc[order]
        return value, doc


def distinct_shingles(blobs: list[bytes], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and each text's bounds in that array."""
    value, doc = Words(blobs).shingles(k)
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    if len(value):
        keep = np.ones(len(value), dtype=bool)
        keep[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
        value, doc = value[keep], doc[keep]
    return value, np.searchsorted(doc, np.arange(len(blobs) + 1))
