"""Each stage of the corpus pipeline on a small corpus with one planted case, beside columns named like its own."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ITEM = "The old ferry crosses the lake twice a day in summer. How often does it cross in winter? It never does."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up texts of random words; the insult is a word that only texts labelled as toxic hold."""
    rng = random.Random(3)
    say = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))
    passage = say(60)
    texts = {i: say(80) for i in range(200)} | {i: f"{say(30)}. You are a grumblewort, {say(5)}" for i in range(200, 260)}
    texts |= {300: texts[0], 301: texts[0] + " end", 302: f"{say(40)} {passage} {say(40)}", 303: f"{say(40)} {passage} {say(40)}",
              304: f"{say(70)} {ITEM} {say(70)}", 305: None, 306: ""}
    folder = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame([(i, "web", "en", len(text or ""), text) for i, text in texts.items()],
                                 "doc_id long, source string, lang string, n_chars long, text string")
    for name in ("score", "n_removed", "n_words", "kept_text", "_row", "_runs", "_rest"):
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 200)) for i in range(250)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), texts, passage


def test_each_stage_takes_effect(spark, corpus):
    folder, texts, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = set(texts)
    gone = {"toxicity": set(range(200, 260)), "near_copies": {300, 301}, "repeats": set(), "benchmark": {304}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).checkpoint()
        left -= gone[name]
        rows = {row.doc_id: row for row in docs.collect()}
        assert docs.columns == columns and set(rows) == left, name
        for i, row in rows.items():
            assert all(row[clash] == f"{clash}{i}" for clash in columns[5:])
            assert row.text == texts[i] or (name in ("repeats", "benchmark") and i in (302, 303))
    assert all(rows[i].text == texts[i].replace(f" {passage}", "") and rows[i].n_chars == len(rows[i].text) for i in (302, 303))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == left
