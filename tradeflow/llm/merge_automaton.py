"""Byte-pair encoding as a deterministic automaton over tokens.

The states are the tokens (the last one read), an arc is labelled with the
token it reads, and the accepted paths are exactly the token sequences that
merging yields. It is compiled merge by merge. Before any merge, every base
symbol may follow every other one. The gadget of merge r, ``left right -> new``,

* adds the arcs of ``new``, provided that ``right`` can still follow ``left``
  once the merges before r have been applied, and
* takes away every arc along which ``left`` meets ``right``: from each token
  that ends in ``left`` at that moment to each token that then begins with
  ``right``.

50,000 tokens have 2.5 billion possible arcs, so arcs are not written out: the
table holds one entry a merge, from which ``broken`` reads for any two tokens
which gadget, if any, took their arc away. Answers are remembered.

A word has one accepted path. ``path`` follows it from left to right, longest
arc first; ``prefix_table`` finds its length for every prefix of the word.
"""

from __future__ import annotations

import json

NEVER = 1 << 60
# Marks the end of a word in tokens that have one. No UTF-8 text has this byte, so its own token goes.
WORD_END = b"\xff"
_REMEMBERED = 1 << 17


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies print bytes as characters: the printable ones of Latin-1 as
    themselves, the others in order from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class MergeAutomaton:
    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.labels = arc_labels(vocabulary, {})
        # Of each left token: the right tokens that it merges with, and the merges' ranks.
        self._partners: dict[int, dict[int, int]] = {}
        # The tokens that stand at the end and at the beginning of each token while it is
        # merged, each with the merge that uses it up.
        self._ends = {token: [(token, NEVER)] for token in vocabulary.values()}
        self._begins = {token: {token: NEVER} for token in vocabulary.values()}
        self._known: dict[tuple[int, int], bool] = {}
        made = {left + right for left, right in merges}
        self.arcs = {label: token for label, token in vocabulary.items() if label not in made}
        for rank, (left, right) in enumerate(merges):
            self._add_gadget(rank, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.longest = max(map(len, self.arcs), default=0)

    def _add_gadget(self, rank: int, left: int, right: int, new: int) -> None:
        self._partners.setdefault(left, {}).setdefault(right, rank)
        labels = self.labels
        if (labels[new] not in self.arcs and self.arcs.get(labels[left]) == left
                and self.arcs.get(labels[right]) == right and self.broken(left, right) == rank):
            self._ends[new] += [(right, rank), *self._ends[right][1:]]
            self._begins[new] |= {left: rank} | {t: r for t, r in self._begins[left].items() if t != left}
            self.arcs[labels[new]] = new

    def broken(self, before: int, after: int) -> int:
        """The first merge whose gadget takes away the arc from ``before`` to ``after``."""
        first, begins = NEVER, self._begins[after]
        for left, until_left in self._ends[before]:
            partners = self._partners.get(left)
            if partners is None or partners.keys().isdisjoint(begins):
                continue
            for right, until_right in begins.items():
                rank = partners.get(right, NEVER)
                # Of equal merges that overlap, the leftmost is applied.
                if rank < first and rank < until_left and rank <= until_right:
                    first = rank
        return first

    def follows(self, before: int, after: int) -> bool:
        known = self._known.get((before, after))
        if known is None:
            if len(self._known) >= _REMEMBERED:
                self._known.clear()
            known = self._known[before, after] = self.broken(before, after) == NEVER
        return known

    def path(self, word: bytes) -> list[int]:
        """The labels of the one accepted path that spells the word."""
        arcs, known, longest, n = self.arcs, self._known, self.longest, len(word)
        if word in arcs:
            return [arcs[word]]
        out: list[int] = []
        dead: set[int] = set()
        at, end, before = 0, min(n, longest), -1
        while at < n:
            while end > at:
                token = arcs.get(word[at:end])
                if token is not None and end not in dead:
                    if before < 0:
                        break
                    fits = known.get((before, token))
                    if fits or fits is None and self.follows(before, token):
                        break
                end -= 1
            else:
                # The token before a position is the same on every path, so the position is dead for all.
                if not out:
                    raise ValueError(f"no token sequence spells {word!r}")
                dead.add(at)
                end = at - 1
                at -= len(self.labels[out.pop()])
                before = out[-1] if out else -1
                continue
            out.append(token)
            before, at = token, end
            end = min(n, at + longest)
        return out

    def prefix_table(self, word: bytes) -> tuple[list[int], list[int]]:
        """Of each prefix, from 0 bytes to all: its last token and its number of tokens.

        The prefix counts as the inside of a longer word. -1 stands for
        prefixes that no token sequence spells.
        """
        arcs, known, longest = self.arcs, self._known, self.longest
        last, count = [-1], [0]
        for stop in range(1, len(word) + 1):
            for start in range(stop - longest if stop > longest else 0, stop):
                token = arcs.get(word[start:stop])
                if token is None or count[start] < 0:
                    continue
                if start:
                    fits = known.get((last[start], token))
                    if not (fits or fits is None and self.follows(last[start], token)):
                        continue
                last.append(token)
                count.append(count[start] + 1)
                break
            else:
                last.append(-1)
                count.append(-1)
        return last, count

    def count_at(self, word: bytes, stop: int, table: tuple[list[int], list[int]], end: bytes = b"") -> int:
        """Tokens of the word cut off after ``stop`` bytes, read from its prefix table.

        ``end`` is the mark that the last symbol of a word carries, if any.
        """
        last, count = table
        if not end or not stop:
            return count[stop]
        for start in range(max(0, stop - self.longest), stop):
            token = self.arcs.get(word[start:stop] + end)
            if token is not None and count[start] >= 0 and (not start or self.follows(last[start], token)):
                return count[start] + 1
        return -1


def read_tokenizer_json(content: str | bytes) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[str, int], bytes]:
    """What a byte-level BPE file of the tokenizers library holds: labels with their ids, merges in
    order, special tokens, and the mark that ends a word (empty if its tokens have none)."""
    spec = json.loads(content)
    model, byte = spec["model"], _byte_of_char()
    suffix = model.get("end_of_word_suffix") or ""

    def label(token: str) -> bytes:
        ended = suffix and token.endswith(suffix)
        body = token[:-len(suffix)] if ended else token
        return bytes(byte[c] for c in body) + (WORD_END if ended else b"")

    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = {label(t): i for t, i in model["vocab"].items() if t not in special}
    if suffix:
        vocabulary.pop(WORD_END, None)
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    return vocabulary, [(label(a), label(b)) for a, b in pairs], special, WORD_END if suffix else b""


def arc_labels(vocabulary: dict[bytes, int], special: dict[str, int]) -> list[bytes]:
    """The bytes that each token id stands for."""
    labels = [b""] * (max([*vocabulary.values(), *special.values()], default=-1) + 1)
    for label, token in [*vocabulary.items(), *((text.encode(), token) for text, token in special.items())]:
        labels[token] = label
    return labels
