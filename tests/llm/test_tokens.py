"""Token ids, texts and counts equal the tokenizers library's, also on odd texts."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeflow.llm import tokens

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def _texts():
    rng = random.Random(5)
    alphabet = "aAbtheE sS'  \n\t\r\x1c\x85\xa0éÉ日本ΣİßǅⅣ²½١́,.!-_🙂 'll'RE'd 123"
    made_up = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    return [*made_up, "", " ", "<|endoftext|>a<|startoftext|> <|endoftext|>", "the reading " * 5000, "x" * 5000]


@pytest.mark.parametrize("name", FILES)
def test_equals_the_library(spark, name):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    content, texts = tokens.tokenizer_file(name), _texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "i int, text string")
    df = df.select("i", tokens.encode(spark, F.col("text"), content).alias("ids"),
                   tokens.count_tokens(spark, F.col("text"), content).alias("n"))
    rows = {r.i: r for r in df.withColumn("back", tokens.decode(spark, F.col("ids"), content)).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text, add_special_tokens=False).ids
        assert rows[i].ids == want and rows[i].n == len(want)
        if name == "byte_bpe_50k.json":
            assert rows[i].back == text
    assert (rows[len(texts)].ids, rows[len(texts)].n, rows[len(texts)].back) == ([], 0, "")


def test_longest_prefix_within_a_budget(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILES[1]))
    own = tokens.Encoder(tokens.tokenizer_file(FILES[1]))
    for text in (_texts()[:40] + ["the reading's and we'll go"]):
        body = own.normalize(text)
        counts = [len(library.encode(body[:i], add_special_tokens=False).ids) for i in range(len(body) + 1)]
        for budget in (0, 1, 3, 7):
            best = max(i for i, n in enumerate(counts) if n <= budget)
            assert own.fit(text, budget) == (best, counts[best])
    df = tokens.fit_to_budget(spark.createDataFrame([("the cat sat", 1), (None, 2)], "text string, n int"), "text",
                              tokens.tokenizer_file(FILES[1]), 2)
    assert [(r.fits_chars, r.fits_tokens) for r in df.orderBy("n").collect()][1] == (0, 0)


def test_remembered_words_stay_within_their_limit():
    asked = []
    known = tokens.Remembered(lambda word: asked.append(word) or len(word), 10)
    for word in [*"abcdefgh", *"aaabbb", *map(str, range(1000)), "x" * 50]:
        assert known["often"] == 5 and known[word] == len(word)
        assert len(known) + len(known.older) <= 10
    assert asked.count("often") == 1
