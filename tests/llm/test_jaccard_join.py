"""The exact join of shingle sets against a comparison of all pairs on small made-up rows."""

import random

import pytest

from tests.llm.test_documents import DOCS, _corpus, _edited, _shingles
from tradeflow.llm.jaccard_join import similar_groups


def _groups(sets, percent):
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and find(a) != find(b):
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((find(a), find(b)))
                    group[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("k, percent", [(5, 80), (3, 60)])
def test_equals_all_pairs(spark, k, percent):
    rows = _corpus()
    got = similar_groups(spark.createDataFrame(rows, DOCS), k, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups({r[0]: _shingles(r[1], k) for r in rows}, percent)


def test_large_families_and_shared_passages(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    pick = lambda n: [rng.choice(words) for _ in range(n)]
    base, passage = pick(300), pick(60)
    # Copies that are close to the first text or to each other only by chance, and texts that share a passage.
    texts = [" ".join(base)] + [" ".join(_edited(base, rng.choice([0.08, 0.12, 0.2]), rng)) for _ in range(150)]
    texts += [" ".join(pick(40) + passage + pick(40)) for _ in range(80)] + [" ".join(pick(rng.randint(0, 12)) + passage) for _ in range(60)]
    rng.shuffle(texts)
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    got = similar_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups({i: _shingles(t, 5) for i, t, *_ in rows}, 80)


def test_repeated_missing_and_no_ids(spark):
    text = "one two three four five six seven"
    rows = [(3, text, 1, "x"), (3, text, 1, "x"), (None, text, 1, "x"), (9, text.upper(), 1, "x"), (1, "other words", 1, "x")]
    got = similar_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1), (3, 3, 3), (3, 3, 3), (9, 3, 3)]
    assert similar_groups(spark.createDataFrame([], DOCS)).collect() == []
