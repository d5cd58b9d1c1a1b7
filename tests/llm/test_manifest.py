"""Document proofs against a tree that is built in memory."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from hexcast.llm.merkle_manifest import prove_documents
from tests.helpers import data_root


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = ["-" if value is None else f"{len(str(value).encode())}:{value}" for value in (row.doc_id, row.source, row.lang, row.n_chars, text)]
    return digest(values)


def tree(nodes):
    """The root, and for each leaf the digests left and right of its path."""
    paths, below = [[] for _ in nodes], [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                for own in below[at]:
                    paths[own].append(([nodes[i] for i in run if i < at], [nodes[i] for i in run if i > at]))
        below = [[own for at in run for own in below[at]] for run in runs]
        nodes = [digest(nodes[at] for at in run) for run in runs]
    return nodes[0], paths


def proofs(rows, found):
    langs = {}
    for row in rows:
        langs.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id, leaf(row, row.text), row))
    names = sorted(langs, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for name in names:
        langs[name].sort(key=lambda item: (item[0], item[1] or 0, item[2]))
        trees.append(tree([item[2] for item in langs[name]]))
    root, above = tree([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, paths), top in zip(names, trees, above):
        for (_, doc, node, row), path in zip(langs[name], paths):
            folded = leaf(row, found(row))
            for left, right in path + top:
                folded = digest([*left, folded, *right])
            siblings = [part for left, right in path + top for part in left + right]
            out.append((doc, node, subroot, root, digest(siblings), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_documents(spark, folder):
    docs = spark.read.parquet(os.path.join(data_root(), folder, "documents.parquet"))
    found = F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!")))
    want = proofs(docs.collect(), lambda row: row.text if row.text is None or row.doc_id % 3 else f"{row.text}!")
    assert sorted(map(tuple, prove_documents(docs, found).collect()), key=str) == want
    assert not all(row[-1] for row in want)


@pytest.mark.parametrize("size", [1, 8, 9, 512, 513])
def test_trees_of_any_size(spark, size):
    docs = spark.range(size).selectExpr("id AS doc_id", "'t' AS text", "IF(id % 7 = 1, 'b', IF(id % 7 = 2, '', 'a')) AS lang", "'s' AS source", "1L AS n_chars",
                                        "0 AS node", "0 AS place")
    assert sorted(map(tuple, prove_documents(docs).collect()), key=str) == proofs(docs.collect(), lambda row: row.text)


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (None, "x", None, None, None), (1, "é\n", "", "s", 2), (1, "é\n", "", "s", 2), (2, "", "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(map(tuple, prove_documents(docs).collect()), key=str) == proofs(docs.collect(), lambda row: row.text)
    assert prove_documents(docs.limit(0)).count() == 0
