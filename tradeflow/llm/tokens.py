"""Encode, decode and count tokens of text columns with byte-pair merge automata.

A tokenizer is given as the content of its ``.json`` file. The driver reads the
file once and ships its content, at most a few megabytes, to the workers, so no
executor needs the file. Special tokens' strings in a text become those tokens,
as in the tokenizers library. A null text counts as empty.
"""

from __future__ import annotations

import os
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.merge_automaton import WORD_END, MergeAutomaton, arc_labels, read_tokenizer_json
from tradeflow.llm.text import small_batches

_REMEMBERED_WORDS = 3 << 16
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
#: How a text is split before merging: with its white space, or into lower-cased words without it.
_SPACED = rf" ?{{letter}}+|{_CONTRACTIONS}| ?{{number}}+| ?[^\s{{letters}}{{numbers}}]+|\s+(?!\S)|\s+"
_WORDS = rf"{{letter}}+|{_CONTRACTIONS}|{{number}}|[^\s{{letters}}{{numbers}}]+"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _splitter(template: str):
    """A function that splits a text by the template's letter and number classes.

    The standard library's engine is twice as fast, but has no such classes;
    it gets them spelled out for texts in Latin script.
    """
    latin = [chr(c) for c in range(0x250)]
    letters = "".join(c for c in latin if unicodedata.category(c)[0] == "L")
    numbers = "".join(c for c in latin if unicodedata.category(c)[0] == "N")
    # The separators U+001C to U+001F are white space to this engine only.
    beyond = re.compile("[^\x00-\x1b\x20-ɏ]")
    fast = re.compile(template.format(letter=f"[{letters}]", number=f"[{numbers}]", letters=letters, numbers=numbers))
    full = regex.compile(template.format(letter=r"\p{L}", number=r"\p{N}", letters=r"\p{L}", numbers=r"\p{N}"))
    return lambda text: (full if beyond.search(text) else fast).findall(text)


class Remembered(dict):
    """Values of words, found when first asked for. Never holds more than ``limit``.

    When half of that is full, it becomes the older half; words asked for again come back from there.
    """

    def __init__(self, find, limit: int = _REMEMBERED_WORDS):
        super().__init__()
        self.find, self.half, self.older = find, limit // 2, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.find(word)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


class Encoder:
    """Token ids and counts of whole texts; remembers frequent words up to a fixed number."""

    def __init__(self, content: bytes):
        vocabulary, merges, self.special, self._end = read_tokenizer_json(content)
        self.automaton = MergeAutomaton(vocabulary, merges)
        self.word_ends = bool(self._end)
        self.split = _splitter(_WORDS if self.word_ends else _SPACED)
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._ids = Remembered(self._encode_word)
        self._counts = Remembered(self._count_word)

    def normalize(self, text: str) -> str:
        if not self.word_ends:
            return text
        # A capital sigma has one lower-case form here, wherever it stands.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def pieces(self, text: str | None) -> list[str]:
        """The words to encode; special tokens are pieces of their own."""
        if not text:
            return []
        if not any(s in text for s in self.special):
            return self.split(self.normalize(text))
        parts = self._special.split(text)
        return list(chain.from_iterable([p] if i % 2 else self.split(self.normalize(p)) for i, p in enumerate(parts)))

    def encode(self, text: str | None) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self._ids.__getitem__, self.pieces(text))), np.int32)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        if word in self.special:
            return (self.special[word],)
        return tuple(self.automaton.path(word.encode() + self._end))

    def _count_word(self, word: str) -> int:
        if word in self.special:
            return 1
        data = word.encode()
        if data + self._end in self.automaton.arcs:
            return 1
        return self.automaton.count_at(data, len(data), self.automaton.prefix_table(data), self._end)

    def count(self, text: str | None) -> int:
        return sum(map(self._counts.__getitem__, self.pieces(text)))

    def counts_inside(self, word: str) -> list[int]:
        """Tokens of each prefix of one piece, from 0 characters to all, if the text ended there."""
        if word in self.special:
            return [self.count(word[:i]) for i in range(len(word))] + [1]
        if word[:1] == "'" and word[1:].isalpha():
            # A contraction cut short is no contraction: its parts are encoded one by one.
            return [sum(map(self._count_word, self.split(word[:i]))) for i in range(len(word) + 1)]
        data = word.encode()
        table = self.automaton.prefix_table(data)
        ends = accumulate((len(c.encode()) for c in word), initial=0)
        return [self.automaton.count_at(data, end, table, self._end) for end in ends]

    def fit(self, text: str | None, budget: int) -> tuple[int, int]:
        """The longest prefix of the normalised text within a token budget: characters, tokens."""
        if not self.word_ends:
            # How white space is split depends on what follows it, so a prefix can differ from the whole text.
            raise ValueError("budgets need a tokenizer that drops white space")
        words = self.pieces(text)
        total = list(accumulate(map(self._counts.__getitem__, words), initial=0))
        whole = bisect_right(total, budget) - 1
        body, at = self.normalize(text or ""), 0
        for word in words[:whole]:
            at = body.index(word, at) + len(word)
        if whole == len(words):
            return len(body), total[-1]
        start = body.index(words[whole], at)
        inside = self.counts_inside(words[whole])
        fits = max(i for i, n in enumerate(inside) if total[whole] + n <= budget)
        return start + fits, total[whole] + inside[fits]


class Decoder:
    """Texts of token ids. A word's end becomes a blank; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, content: bytes):
        vocabulary, _, special, _ = read_tokenizer_json(content)
        self.labels = pa.array([label.replace(WORD_END, b" ") if len(label) > 1 else label for label in arc_labels(vocabulary, special)],
                               pa.large_binary())

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The arcs' labels one after another, for all texts of a batch at once."""
        ids = ids.fill_null([])
        spelled = self.labels.take(ids.flatten())
        _, offsets, data = spelled.buffers()
        at = np.frombuffer(offsets, np.int64)[:len(spelled) + 1] if len(spelled) else np.zeros(1, np.int64)
        ends = at[np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)))].tolist()
        text = memoryview(data) if data else b""
        return [str(text[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def _made(kind: type, content: bytes):
    return kind(content)


def _shipped(spark: SparkSession, content: bytes, kind: type = Encoder):
    small_batches(spark)
    held = spark.sparkContext.broadcast(content)
    return lambda: _made(kind, held.value)


def _list_array(values: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *values])))


def encode(spark: SparkSession, text: Column, tokenizer: bytes) -> Column:
    """Token ids of each whole text as ``array<int>``; null and empty texts give an empty array.

    Each task makes its own encoder and lets go of it at its end, so later jobs find the workers' memory free.
    """
    small_batches(spark)
    held = spark.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = None
        for texts in batches:
            own = own or Encoder(held.value)
            yield _list_array([own.encode(t.as_py()) for t in texts])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # Not deterministic in name only: the optimiser may then not repeat it for each use of the ids.
    return F.arrow_udf(run, "array<int>").asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column, tokenizer: bytes) -> Column:
    """The text that token ids spell; bytes that are no UTF-8 become U+FFFD, a null gives an empty text."""
    decoder = _shipped(spark, tokenizer, Decoder)

    def run(ids: pa.Array) -> pa.Array:
        return pa.array(decoder().decode(ids), pa.string())

    run.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(ids)


def count_tokens(spark: SparkSession, text: Column, tokenizer: bytes) -> Column:
    """Number of tokens of each whole text; 0 for null and empty texts."""
    encoder = _shipped(spark, tokenizer)

    def run(texts: pa.Array) -> pa.Array:
        own = encoder()
        return pa.array([own.count(t.as_py()) for t in texts], pa.int64())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "bigint")(text)


def fit_to_budget(df: DataFrame, text: str, tokenizer: bytes, budget: int) -> DataFrame:
    """Add ``fits_chars`` and ``fits_tokens``: the longest prefix of each text within a token budget.

    Prefixes are those of the text as the tokenizer normalises it. The counts
    come from the words' prefix tables; nothing is encoded again.
    """
    encoder = _shipped(df.sparkSession, tokenizer)

    def run(texts: pa.Array) -> pa.Array:
        own = encoder()
        cut = [own.fit(t.as_py(), budget) for t in texts]
        return pa.StructArray.from_arrays([pa.array([c[i] for c in cut], pa.int64()) for i in (0, 1)], ["chars", "tokens"])

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    fitted = F.arrow_udf(run, "struct<chars:bigint,tokens:bigint>")(F.col(text))
    return (df.withColumn("_fit", fitted)
            .withColumns({"fits_chars": F.col("_fit.chars"), "fits_tokens": F.col("_fit.tokens")}).drop("_fit"))
