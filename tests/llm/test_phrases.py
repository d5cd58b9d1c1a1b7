"""Phrases against counting everything, on made-up rows and on the test tables."""

import os
import re
from collections import Counter, defaultdict

import pytest

from hexcast.llm.phrases import mine_phrases
from tests.helpers import data_root


def counted_phrases(rows, most=2000, least=30, cover=80):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate({at: at + 32 for at in range(65, 91)})):
            words = [word for word in re.split("[ \t]", piece) if word]
            sizes[lang] += len(words)
            for length in range(1, 5):
                counts[lang].update(zip(*(words[at:] for at in range(length))))
    out = []
    for lang, uses in counts.items():
        found = {phrase: a for phrase, a in uses.items() if len(phrase) > 1 and a >= least}
        covered = {phrase[i:j] for phrase, a in found.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
                   if j - i < len(phrase) and 100 * a >= cover * found[phrase[i:j]]}
        scored = []
        for phrase in found.keys() - covered:
            a = found[phrase]
            score, k = min((2000000 * a // (uses[phrase[:k]] + uses[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), uses[phrase[:k]], uses[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("most", [2000, 5])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_documents(spark, folder, most):
    docs = spark.read.parquet(os.path.join(data_root(), folder, "documents.parquet"))
    want = counted_phrases([(row.lang, row.text) for row in docs.collect()], most)
    assert sorted(map(tuple, mine_phrases(docs, most).collect())) == want


def test_the_frontier_grows_until_enough_phrases_are_settled(spark):
    # The best pairs all lie within longer phrases, so that the first threshold settles too few.
    rows = [("x", f"a{i} b{i} c{i} d{i}. ") for i in range(30) for _ in range(40)] + [("x", f"e{i} f{i}. e{i}. ") for i in range(9) for _ in range(31)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    for most in (1, 4, 34):
        assert sorted(map(tuple, mine_phrases(docs, most).collect())) == counted_phrases(rows, most)


def test_odd_rows(spark):
    rows = [(None, "One two,\tone  TWO\vone two"), ("und", "one two"), ("", "É é É é"), ("e", ""), ("f", None), ("g", ".,;"), ("", "a" * 100_000)]
    docs = spark.createDataFrame([(*row, 1) for row in rows * 2], "lang string, text string, uses int")
    got = sorted(map(tuple, mine_phrases(docs, least_uses=2).collect()))
    assert got == counted_phrases(rows * 2, least=2) and got
    assert mine_phrases(docs.limit(0)).count() == 0
