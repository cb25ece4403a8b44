"""Operators on documents against brute-force versions on small made-up rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tradeflow.llm.decontamination import _walk_hashes, find_benchmark_items
from tradeflow.llm.language import fit_language_model, predict_language
from tradeflow.llm.line_dedup import drop_repeated_lines
from tradeflow.llm.near_duplicates import near_duplicate_groups
from tradeflow.llm.search import _build, build_index, search
from tradeflow.llm.text import mix

DOCS = "doc_id long, text string, node long, score string"


def _corpus():
    """Base texts with edited, exact and joined copies, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 5)))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 200))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            texts.append("\n ".join(copy) if rng.random() < 0.3 else " ".join(copy).upper())
    texts += [None, "", " \n\t", "one", "ONE ", "two words", "word " * 20_000]
    rng.shuffle(texts)
    return [(i, t, 1, "x") for i, t in enumerate(texts)]


def _shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("k", [4, 5])
def test_near_duplicate_groups(spark, k):
    rows = _corpus()
    sets = {r[0]: _shingles(r[1], k) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS), k).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def _edited(words, share, rng):
    """The words with runs of new ones in some places, so that about ``share`` of the five-word shingles change."""
    words = list(words)
    for at in rng.sample(range(0, len(words) - 5, 10), round(share * len(words) / 10)):
        words[at:at + 6] = [f"n{rng.getrandbits(40)}" for _ in range(6)]
    return words


def test_copies_that_are_only_similar_to_their_original(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(1000)]
    texts = [" ".join(_edited(base, 0.08, rng)) for _ in range(400)]
    texts.insert(200, " ".join(base))
    sets = [_shingles(t, 5) for t in texts]
    alike = lambda a, b: len(a & b) / len(a | b)
    assert min(alike(sets[200], s) for s in sets) >= 0.8 > max(alike(sets[0], s) for s in sets[1:200])
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_pairs_in_a_large_family_of_template_texts(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(150):
        one = _edited(base, 0.12, rng)
        texts += [" ".join(one), " ".join(_edited(one, 0.1, rng))]
    sets = [_shingles(t, 5) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 100
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_repeated_lines(spark):
    rows = [(1, "Some long line\nshort\nown line of one", 0, ""), (2, " some LONG line\t\nshort\nother own line", 0, ""),
            (3, "Some long line", 0, ""), (4, None, 0, ""), (5, "", 0, ""), (6, "twice here only\ntwice here only", 0, ""),
            (None, "Some long line", 0, "")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: (rows[0][1], 3, 0), 2: ("short\nother own line", 3, 1), 3: ("", 1, 1), 4: (None, 1, 0), 5: ("", 1, 0),
                   6: (rows[5][1], 2, 0), None: ("Some long line", 1, 0)}
    three = drop_repeated_lines(spark.createDataFrame(rows[:2], DOCS), min_documents=3)
    assert all(r.n_dropped == 0 for r in three.collect())


def test_language_on_held_out_texts(spark):
    rng = random.Random(1)
    words = {"xa": "the of and with under water".split(), "xb": "der und mit wasser über für".split()}
    made = [(i, " ".join(rng.choice(words[lang]) for _ in range(30)), lang) for i, lang in enumerate(["xa", "xb"] * 40)]
    df = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = fit_language_model(df.where("doc_id < 60"))
    odd = [(90, None, None), (91, "12 !!", None), (92, "", "xa"), (93, "the water " * 50_000, None)]
    got = {r.doc_id: r for r in predict_language(df.where("doc_id >= 60").union(spark.createDataFrame(odd, df.schema)), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in made[60:])
    assert [got[i].lang_pred for i in (90, 91, 92, 93)] == ["und", "und", "und", "xa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = fit_language_model(df.where("false"))
    assert {r.lang_pred for r in predict_language(df, nothing).collect()} == {"und"}


def _distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_benchmark_items_in_documents(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    items = [[word() for _ in range(rng.randint(6, 40))] for _ in range(20)]
    docs = []
    for i in range(200):
        text = [word() for _ in range(rng.randint(0, 100))]
        if i % 2:
            part = list(rng.choice(items))
            for _ in range(rng.randint(0, len(part) // 4)):
                at = rng.randrange(len(part))
                part[at:at + 1] = rng.choice([[], [word()], [part[at], word()]])
            text += part + [word()] * rng.randint(0, 3)
        docs.append((i, " ".join(text), 0, ""))
    want = {(d, j): e for d, text, *_ in docs for j, item in enumerate(items)
            if (e := _distance(item, text.split())) <= len(item) * 20 // 100}
    bench = spark.createDataFrame([(j, " ".join(i).upper()) for j, i in enumerate(items)] + [(90, None), (91, "a b"), (None, "x")],
                                  "item_id long, text string")
    got = find_benchmark_items(spark.createDataFrame([*docs, (900, None, 0, ""), (None, "a b", 0, "")], DOCS), bench).collect()
    found = {(r.doc_id, r.item_id): r.edits for r in got}
    assert found == {pair: want[pair] for pair in found}
    assert len(found) >= 0.98 * len(want) and {p for p, e in want.items() if not e} <= set(found)
    assert find_benchmark_items(spark.createDataFrame(docs, DOCS), bench.where("false")).count() == 0


def test_walk_hashes_tell_edited_from_unrelated_texts():
    rng = np.random.default_rng(11)
    share = 1 / np.arange(1, 50_001)
    share /= share.sum()
    items, edited, unrelated = [], [], []
    for n in rng.integers(6, 80, 3000):
        # Word numbers as frequent as in a language: the commonest makes up a twelfth of a text.
        text, other = rng.choice(50_000, (2, n + 20), p=share).astype(np.uint64)
        copy = text.tolist()
        for _ in range(n // 5):
            at = int(rng.integers(n - n // 5))
            kind = rng.integers(3)
            copy[at:at + (kind != 1)] = [] if kind == 0 else [int(rng.integers(1 << 40))]
        items.append(mix(text[:n]))
        edited.append(mix(np.array(copy[:n], np.uint64)))
        unrelated.append(mix(other[:n]))
    size = np.array([len(i) for i in items])
    hashed = _walk_hashes(items, size)
    assert (hashed == _walk_hashes(edited, size)).any(axis=1).mean() >= 0.98
    assert (hashed == _walk_hashes(unrelated, size)).any(axis=1).mean() < 0.05


def test_search_equals_brute_force(spark):
    import math
    from collections import Counter
    rows = _corpus()
    df = spark.createDataFrame(rows, DOCS)
    words = {i: Counter(w.lower() for w in (t or "").split()) for i, t, *_ in rows}
    average = sum(sum(c.values()) for c in words.values()) / len(words)
    frequency = Counter(w for c in words.values() for w in c)
    got = search(build_index(df), df.selectExpr("doc_id as query_id", "text"), 5).orderBy("query_id", "rank").collect()
    for q, terms in words.items():
        score = {}
        for i, c in words.items():
            norm = 1.2 * (0.25 + 0.75 * sum(c.values()) / average)
            score[i] = sum(math.log(1 + (len(words) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * c[w] * 2.2 / (c[w] + norm)
                           for w in terms if w in c)
        want = sorted((-round(s, 9), i) for i, s in score.items() if s > 0)[:5]
        assert [r.doc_id for r in got if r.query_id == q] == [i for _, i in want]
    assert search(build_index(df.where("false")), df.selectExpr("doc_id as query_id", "text")).count() == 0


def test_index_keeps_texts_of_one_language_together():
    # Made-up texts from two vocabularies, each of which repeats one word of its own.
    words = [[f"{side}{k}" for k in range(12)] for side in "ab"]
    texts = [" ".join(words[i % 2] + [words[i % 2][i // 2 % 12]] * 3) for i in range(96)]
    shard, = _build(iter([pa.record_batch({"doc_id": pa.array(range(96)), "text": pa.array(texts)})]))
    side = np.frombuffer(shard.column(0)[0].as_buffer(), np.int64) % 2
    assert (np.diff(side) != 0).sum() == 1


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_repeated_lines])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
