"""Models over texts and pages, on made-up rows and on held-out labels of the test tables."""

import math
import os
import random
import re
from collections import Counter
from html import unescape

import numpy as np
from pyspark.sql import functions as F

from hexcast.llm import decontamination, queries
from hexcast.llm.decontamination import drop_contaminated, find_benchmark_items
from hexcast.llm.language_model import LONG_WORD, score_texts, tokens
from hexcast.llm.page_text import extract_text
from hexcast.llm.toxicity import Grammar, learn_grammar, score_toxicity
from tests.helpers import data_root

ITEM = "The old ferry crosses the lake twice a day in summer. How often does it cross in winter? It never does."


def test_benchmark_items_are_found_in_any_case_and_place(spark):
    filler = " ".join(f"word{i} of the lake" for i in range(400))
    rows = [(1, f"{filler} {ITEM.upper()} {filler}"), (2, filler), (3, None), (4, ""), (5, ITEM.replace("summer", "spring")),
            (6, "How often does it cross in winter? It never does.")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, score int")
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "")], "item_id long, text string")
    assert sorted((row.doc_id, row.item_id) for row in find_benchmark_items(docs, items).collect()) == [(1, 7), (5, 7)]
    assert sorted(row.doc_id for row in drop_contaminated(docs, items).collect()) == [2, 3, 4, 6]
    assert find_benchmark_items(docs, items.limit(0)).count() == 0


def test_benchmark_items_score_alike_in_any_number_of_passes(spark, monkeypatch):
    rng = random.Random(2)
    say = lambda n: " ".join(f"w{int(rng.expovariate(0.01))}" for _ in range(n))
    items = [(i, f"{say(14)}? {say(4)}.") for i in range(60)] + [(60, "w1."), (61, "")]
    rows = [(i, f"{say(rng.randrange(200))} {items[i][1] if i % 2 else ''} {say(rng.randrange(200))}") for i in range(60)]
    rows.append((60, " ".join([say(3000), items[5][1], say(3000), items[7][1]])))
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")

    def find():
        return sorted(tuple(row) for row in find_benchmark_items(docs, benchmark).collect())

    whole = find()
    assert {row[:2] for row in whole} == {(i, i) for i in range(1, 60, 2)} | {(60, 5), (60, 7)}
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 9)
    monkeypatch.setattr(decontamination, "_TABLE_CELLS", 16)
    assert [row[:3] for row in find()] == [row[:3] for row in whole]
    assert np.allclose([row[3:] for row in find()], [row[3:] for row in whole])


def test_long_benchmark_items_are_known_by_question_and_answer(spark):
    background = " ".join(f"Fact {i} of the harbour says that crane{i} lifts load{i}." for i in range(8))
    end = "Which of the northern harbour cranes was painted green after the great storm? The smallest crane by the old customs house."
    long_answer = " ".join(f"reason{i}" for i in range(90))
    docs = spark.createDataFrame([(1, f"{background} {end}"), (2, background), (3, f"So: {end} Indeed."), (4, f"Why so? {long_answer}"),
                                  (5, long_answer[:500])], "doc_id long, text string")
    items = spark.createDataFrame([(7, f"{background} {end}"), (8, f"Why so? {long_answer}.")], "item_id long, text string")
    assert sorted((row.doc_id, row.item_id) for row in find_benchmark_items(docs, items).collect()) == [(1, 7), (3, 7), (4, 8)]
    assert [row.doc_id for row in drop_contaminated(docs, items).orderBy("doc_id").collect()] == [2, 5]


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = queries.table(spark, folder, "labels").select("doc_id", "toxic")
    rows = queries.toxicity(spark, folder).where("held_out").join(labels, "doc_id").where("toxic IS NOT NULL")
    right = rows.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0]
    assert right > 0.97


def test_insults_count_by_what_stands_around_them():
    # Made-up insult and sentences.
    grammar = Grammar({"grumble": 1.0}, np.zeros(7), 0.0)
    said = {text: dict(zip(("outright", "targeted", "negated", "reported", "threatened", "addressed"), np.expm1(grammar.features(text)).round(6)))
            for text in ["You are a grumblewort", "You are not a grumblewort", "You are not alone, grumblewort", "She said: grumblewort",
                         "We will kill you", "We will never kill you", "grumblewort. You there"]}
    marks = {text: {mark for mark, value in found.items() if value} for text, found in said.items()}
    assert list(marks.values()) == [{"outright", "targeted"}, {"outright", "targeted", "negated"}, {"outright", "targeted"},
                                    {"outright", "targeted", "reported"}, {"threatened"}, set(), {"outright"}]


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "fine")], "doc_id long, text string")
    grammar = learn_grammar(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= row.score < 0.5 for row in score_toxicity(docs, grammar).collect())


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    rows = queries.language_model(spark, os.path.join(data_root(), "sf0.01")).where("held_out")
    base, score = rows.agg(F.sum("base_score"), F.sum("score")).first()
    assert base < score < 0


def test_contexts_of_one_source_are_learned_beside_others(spark):
    # Made-up texts: each source repeats its own words in a fixed order and fills one partition.
    rows = [(source, " ".join(f"s{source}w{i * 37 % 101}" for i in range(60)) + " ") for source in range(16)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize([(i, text * 150) for i, text in rows], 16), "doc_id long, text string")
    base, score, tokens = score_texts(docs, F.lit(False)).agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert (score - base) / tokens > 1


def test_texts_are_split_into_words_together():
    """Words of all lengths, some of which differ in their last letter, or in a byte of zero, alone."""
    words = [b"a" * size + last for size in range(LONG_WORD + 9) for last in (b"b", b"c", b"\0", b"")]
    texts = [b"", b" \t", b"\n".join(words), b"The THE\x0bthe ", "É é".encode(), b" ".join(reversed(words)) + b"\r"]
    want = [[*text.lower().split(), b""] for text in texts]
    numbers, firsts = tokens(texts)
    assert firsts.tolist() == [sum(map(len, want[:i])) for i in range(len(texts))]
    pairs = set(zip([word for text in want for word in text], numbers.tolist(), strict=True))
    assert len(pairs) == len({word for word, _ in pairs}) == len({number for _, number in pairs})


def test_page_text(spark):
    pages = [(1, "<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n two<p>Three</article><footer>Imprint</footer>", "A & B\nOne two\nThree"),
             (2, None, ""), (3, "", ""), (4, "<script>var a = '<p>no</p>'</script>", ""), (5, "plain text", "plain text"),
             (7, "<article><p>So <math><semantics><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></semantics></math> holds.</p></article>", "So a=2 holds."),
             (6, "<div id=content><p>Yes.</p><div class=comments><p>A reader's comment.</p></div></div>", "Yes.")]
    table = spark.createDataFrame([(i, "u", html) for i, html, _ in pages], "page_id long, url string, html string")
    assert {row.page_id: (row.text, row.n_chars) for row in extract_text(table).collect()} == {
        i: (text, len(text)) for i, _, text in pages}


LINE = "Engineers found the northern pier cracked from the waterline down to the bed of the river last week again."


def test_main_text_of_unusual_pages(spark):
    """Linked paragraphs, attributes of the training pages, odd mark-up, and pages of plain blocks."""
    linked = '<p><a href="b">Read the full report of the council here</a></p>'
    report = "Read the full report of the council here"
    cases = [('<div data-main="true"><p>Hello there my friend.</p></div>', "Hello there my friend."),
             ("<article><p>a <![foo[ x ]]> b</p><![CDATA[ y ]]><p>c</p><![if", None),
             (f"<nav><a href=x>Menu</a></nav><article><p>{LINE}</p>{linked}</article><footer>Imprint</footer>", f"{LINE}\n{report}"),
             (f"<article>{linked}<p>{LINE}</p>{linked}</article>", f"{report}\n{LINE}\n{report}"),
             (f"<div>Home | News</div><div>{LINE}</div><div>{LINE}</div><div>&copy; 2024 Harbour Post</div>", f"{LINE}\n{LINE}"),
             *[(tags * 100_000, "") for tags in ("<b>", "<b></i>", "<p><b>", "<li>")], ("<![x" * 100_000, None)]
    pages = spark.createDataFrame([(i, "u", html) for i, (html, _) in enumerate(cases)], "page_id long, url string, html string")
    got = {row.page_id: row.text for row in extract_text(pages).collect()}
    assert all(want is None or got[i] == want for i, (_, want) in enumerate(cases))


def test_main_text_equals_the_articles_of_the_test_pages(spark):
    folder = os.path.join(data_root(), "sf0.01")
    html = {row.page_id: row.html for row in queries.table(spark, folder, "pages").collect()}
    for row in queries.page_text(spark, folder).collect():
        article = re.search("<article[^>]*>(.*?)</article>", html[row.page_id], re.DOTALL)[1]
        assert "".join(row.text.split()) == "".join(unescape(re.sub("<[^>]+>", "", article)).split())


def test_word_frequencies_against_counting_them(spark):
    rows = [(1, "The lake the LAKE"), (2, None), (3, ""), (4, "a lake\tin É"), (5, "held out lake"), (5, "held out lake"), (6, "word " * 30_000), (None, "lake")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, uses int")
    held = {5, 2}
    words = {doc: [*(text or "").lower().split(), ""] for doc, text in rows}
    counts = Counter(word for doc, text in rows if doc not in held for word in words[doc])
    total, distinct = counts.total(), len(counts)
    want = sorted(((doc or 0), doc in held, len(words[doc]), sum(counts[word] > 0 for word in words[doc]), total,
                   round(sum(math.log10((counts[word] + 1) / (total + distinct + 1)) for word in words[doc]), 3)) for doc, _ in rows)
    got = score_texts(docs, F.coalesce(F.col("doc_id").isin(*held), F.lit(False))).collect()
    assert sorted((row.doc_id or 0, row.held_out, row.n_tokens, row.n_known, row.train_tokens, round(row.base_score, 3)) for row in got) == want
    assert all(math.isfinite(row.score) and row.score < 0 for row in got)
