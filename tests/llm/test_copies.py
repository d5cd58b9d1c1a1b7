"""Copies, repeats and links against brute force over made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest

from hexcast.llm import jaccard_join, vector_links
from hexcast.llm.jaccard_join import near_copies
from hexcast.llm.repeats import remove_repeats
from hexcast.llm.vector_links import link_vectors

ODD = [(900, None), (901, ""), (902, " \t\n"), (None, "a b c d"), (903, "A b c D"), (3, "same id, other text"), (904, "x " * 5000)]


def components(ids, linked):
    """The smallest id that links reach from each place."""
    labels = list(ids)
    while True:
        new = [min([labels[i], *(labels[j] for j in linked[i])]) for i in range(len(ids))]
        if new == labels:
            return labels
        labels = new


def edited_copies():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    rows = []
    for size in (3, 5, 9, 40, 150, 400):
        base = rng.choices(words, k=size)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(size // 40 + 2)):
                copy[rng.randrange(size)] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    passage = rng.choices(words, k=45)
    return rows + [(len(rows) + i, " ".join(rng.choices(words, k=30) + passage)) for i in range(60)]


@pytest.mark.parametrize(("length", "percent", "block"), [(4, 85, 1024), (5, 80, 8)])
def test_near_copies_equal_brute_force(spark, monkeypatch, length, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    rows = edited_copies() + [row for row in ODD if row[0] not in (None, 3)]
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    linked = [[j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= percent * len(a | b)] for a in sets]
    expected = dict(zip((i for i, _ in rows), zip(map(len, sets), components([i for i, _ in rows], linked), strict=True), strict=True))
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), length, percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == expected
    assert sum(row.kept for row in found) == len({component for _, component in expected.values()})


def test_removed_repeats_equal_brute_force(spark):
    rows = edited_copies() + ODD + [ODD[-1]]
    texts, window = [(text or "").split() for _, text in rows], 12
    uses = Counter(tuple(words[i:i + window]) for words in texts for i in range(len(words) - window + 1))
    expected = []
    for (doc, _), words in zip(rows, texts, strict=True):
        gone = {j for i in range(len(words) - window + 1) if uses[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
        expected.append((doc, len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone)))
    docs = spark.createDataFrame([(*row, "kept") for row in rows], "doc_id long, text string, n_words string").repartition(4)
    found = remove_repeats(docs, window).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    vectors = [(c + rng.standard_normal(16) * 0.17).tolist() for c in centres for _ in range(40)] + rng.standard_normal((300, 16)).tolist()
    vectors += [vectors[0], [0.0] * 16, [float("nan")] * 16, None, [None] * 16]
    table = np.array([v if v and None not in v and np.isfinite(v).all() else [0.0] * 16 for v in vectors])
    length = np.linalg.norm(table, axis=1, keepdims=True)
    unit = table / np.where(length > 0, length, 1)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    labels = components(list(range(len(vectors))), [np.flatnonzero(row).tolist() for row in near])
    found = link_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(4)).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in found} == {
        i: (int(near[i].sum()), labels[i]) for i in range(len(vectors))}


def share_of_pairs_found(spark, seed, shared):
    """Links 40 near pairs among 6,000 random vectors that have a direction in common."""
    rng = np.random.default_rng(seed)
    vectors = rng.standard_normal((6000, 64)) + shared * rng.standard_normal(64)
    noise = rng.standard_normal((40, 64)) * 0.25 * np.linalg.norm(vectors[:40], axis=1, keepdims=True) / 8
    vectors = np.concatenate([vectors, vectors[:40] + noise])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    component = {row.vec_id: row.component_id for row in link_vectors(table.repartition(4)).collect()}
    return np.mean([component[a] == component[b] for a, b in np.argwhere(np.triu(unit @ unit.T >= 0.95, 1))])


def test_rare_links_are_found_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_VECTORS", 4)
    assert share_of_pairs_found(spark, 4, 0) > 0.96


def test_links_are_found_beside_a_common_direction(spark):
    assert share_of_pairs_found(spark, 5, 1.5) > 0.96


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies(docs).count() == remove_repeats(docs).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
