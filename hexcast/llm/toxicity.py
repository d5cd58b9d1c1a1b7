"""Toxicity of texts by a weighted finite-state grammar of clauses.

Small transducers read a clause word by word.  Each passes every symbol on and marks those in its scope: the words
after a negation up to the next comma, all after a verb of saying, those soon after an addressed person, and persons
named soon after a threat or an insult.  They are composed into one table, each reading what those before it marked: a
negated threat threatens nobody.  A text's score adds up the insults' weights by how they are marked, so "you are an
idiot" counts for more than "nobody said idiot".  An insult entry is a whole word or a word's beginning, so inflected and
compound forms are known too; the entries and all weights are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import batches_of, text_rows

#: Words that open a context, in English, German, French and Spanish.
TARGETS = frozenset("you your you're u he she they du dich dir ihr sie tu toi vous il elle tú te usted ustedes él ella".split())
NEGATIONS = frozenset("not no never isn't aren't nicht kein keine nie ne pas jamais non nunca tampoco".split())
REPORTS = frozenset("said says wrote quoted called sagte sagt schrieb dit disait écrit dijo dice escribió".split())
THREATS = frozenset("kill hurt destroy beat töten umbringen schlagen tuer frapper matar golpear".split())

#: Lengths of the word beginnings that may become entries of the insult lexicon.
BEGINNINGS = range(4, 9)
_CACHED_WORDS = 500_000
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_SYMBOL = re.compile(_WORD.pattern + "|,")
_CLAUSE = re.compile(r"[.!?;\n]+")
_COUNT = pa.schema([("pattern", pa.string()), ("uses", pa.int64())])
_FEATURES = ("outright", "targeted", "negated", "reported", "threatened", "addressed", "density")
_SYMBOLS = ("word", "insult", "threat", "target", "negation", "report", "pause")
_KNOWN = {word: _SYMBOLS.index(symbol) for symbol, words in [("threat", THREATS), ("report", REPORTS), ("negation", NEGATIONS),
                                                             ("target", TARGETS), ("pause", [","])] for word in words}


@dataclass(frozen=True)
class Scope:
    """A transducer that marks the next ``reach`` symbols after an opening one; its state is how many are left."""

    opener: str
    mark: str
    reach: float
    closer: str = ""

    def step(self, state: float, symbol: frozenset[str]) -> tuple[float, frozenset[str]]:
        if self.closer in symbol:
            return 0, symbol
        opens = self.opener in symbol and "negated" not in symbol
        return self.reach if opens else max(0, state - 1), symbol | {self.mark} if state else symbol


#: Each reads the marks of those before it.
SCOPES = (Scope("negation", "negated", 4, closer="pause"), Scope("report", "reported", math.inf), Scope("target", "targeted", 5),
          Scope("threat", "threatened", 3), Scope("insult", "addressed", 3))


def compose(scopes: tuple[Scope, ...]) -> list[list[tuple[int, frozenset[str]]]]:
    """One transducer for all: for each state it can reach and each symbol, the next state and the marked symbol."""
    states = {(0,) * len(scopes): 0}
    table = []
    for state in (queue := list(states)):
        row = []
        for name in _SYMBOLS:
            symbol, following = frozenset([name]), []
            for scope, left in zip(scopes, state):
                left, symbol = scope.step(left, symbol)
                following.append(left)
            if tuple(following) not in states:
                states[tuple(following)] = len(states)
                queue.append(tuple(following))
            row.append((states[tuple(following)], symbol))
        table.append(row)
    return table


_TABLE = compose(SCOPES)


def patterns(word: str) -> list[str]:
    """The entries that accept a word: itself, marked by a final space, and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


@dataclass
class Grammar:
    """The insult lexicon's weights, and the weights of a text's clause sums."""

    insults: dict[str, float]
    weights: np.ndarray
    bias: float
    cache: dict[str, float] = field(default_factory=dict, repr=False)

    def insult(self, word: str) -> float:
        found = self.cache.get(word)
        if found is None:
            if len(self.cache) >= _CACHED_WORDS:
                self.cache.clear()
            found = self.cache[word] = max(self.insults.get(pattern, 0.0) for pattern in patterns(word))
        return found

    def features(self, text: str) -> np.ndarray:
        """Sums of insult weights by their marks, damped so that long texts don't gain by length."""
        sums = dict.fromkeys(_FEATURES, 0.0)
        text = text.lower()
        words = _WORD.findall(text)
        if any(self.insult(word) or word in THREATS for word in words):
            for clause in _CLAUSE.split(text):
                self._read(_SYMBOL.findall(clause), sums)
        sums["density"] = 100 * sums["outright"] / (len(words) + 20)
        return np.log1p(list(sums.values()))

    def _read(self, said: list[str], sums: dict[str, float]) -> None:
        """Runs the composed transducer over a clause that holds an insult or a threat."""
        weights = [self.insult(word) for word in said]
        if not any(weights) and THREATS.isdisjoint(said):
            return
        state = 0
        for word, weight in zip(said, weights):
            state, marks = _TABLE[state][_KNOWN.get(word, 1 if weight else 0)]
            if weight:
                sums["outright"] += weight
                for mark in marks & {"targeted", "negated", "reported"}:
                    sums[mark] += weight
            if "target" in marks:
                for mark in marks & {"threatened", "addressed"}:
                    sums[mark] += 1

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights + self.bias, -30, 30))))


def _count_patterns(known=None):
    def count(batches):
        uses: Counter[str] = Counter()
        for batch in batches:
            for text in text_rows(batch):
                found = {p for word in set(_WORD.findall(text.decode("utf-8").lower())) for p in patterns(word)}
                uses.update(found if known is None else found & known.value.keys())
        yield from batches_of(_COUNT, [{"pattern": list(uses), "uses": list(uses.values())}])
    return count


def _learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Entries that toxic texts use far more often than others, with their shrunken log odds.

    Their number is bounded by the words of the labelled sample.
    """
    spark = labelled.sparkSession

    def uses(label: int, known=None) -> DataFrame:
        return (labelled.where(F.col("toxic") == label).select("text")
                .mapInArrow(_count_patterns(known), "pattern string, uses long")
                .groupBy("pattern").agg(F.sum("uses").alias("uses")))

    toxic = {r.pattern: r.uses for r in uses(1).where("uses >= 3").collect()}
    clean = {r.pattern: r.uses for r in uses(0, spark.sparkContext.broadcast(toxic)).collect()}
    totals = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    ratio = totals.get(1, 0) / max(1, totals.get(0, 0))
    odds = {p: np.log((n + 2 * ratio) / ((clean.get(p, 0) + 2) * max(ratio, 1e-9))) for p, n in toxic.items()}
    return {p: float(weight) for p, weight in odds.items() if weight > 2 * np.log(2) and toxic[p] > clean.get(p, 0)}


def _fit(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps with a small ridge, which also holds separable labels."""
    table = np.c_[features, np.ones(len(features))]
    ridge = np.r_[np.full(features.shape[1], 0.05), 1e-3]
    beta = np.zeros(table.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(table @ beta, -30, 30)))
        step = np.linalg.solve((table.T * (p * (1 - p))) @ table + np.diag(ridge),
                               table.T @ (labels - p) - ridge * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return beta[:-1], float(beta[-1])


def learn_grammar(docs: DataFrame, labels: DataFrame, labelled_rows: int = 40_000) -> Grammar:
    """Learns from at most ``labelled_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1); null labels are ignored and of several labels of a
    document the greatest holds.  Clause weights are fitted on documents that the entries used for
    them have not seen.  Without both labels present every text scores the share of toxic labels.
    """
    chosen = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    labelled = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .withColumn("half", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2))).checkpoint())
    part = Grammar(_learn_insults(labelled.where("half = 0")), np.zeros(len(_FEATURES)), 0.0)
    rows = (labelled.where("half = 1").select("doc_id", "text", "toxic")
            .mapInArrow(_describe(part), "toxic int, features array<double>").collect())
    labels_seen = np.array([row.toxic for row in rows], float)
    if len(set(labels_seen.tolist())) < 2:
        share = (labels_seen.sum() + 0.5) / (len(rows) + 1) if rows else 0.25
        return Grammar({}, np.zeros(len(_FEATURES)), float(np.log(share / (1 - share))))
    weights, bias = _fit(np.array([row.features for row in rows]), labels_seen)
    return Grammar(_learn_insults(labelled), weights, bias)


def _describe(grammar: Grammar):
    schema = pa.schema([("toxic", pa.int32()), ("features", pa.list_(pa.float64()))])

    def describe(batches):
        for batch in batches:
            yield from batches_of(schema, [{
                "toxic": batch.column("toxic").cast(pa.int32()),
                "features": [grammar.features(text.decode("utf-8")).tolist() for text in text_rows(batch)]}])
    return describe


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, higher where the text is more likely toxic.

    Only the text decides; null and empty texts score as a text without any clause that matters.
    Other columns are kept, but for one named score.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import DoubleType, StructType

    docs = docs.select(*(name for name in docs.columns if name != "score"))
    result = StructType(list(docs.schema)).add("score", DoubleType())
    schema = to_arrow_schema(result)
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def score(batches):
        for batch in batches:
            scores = pa.array([shared.value.score(text.decode("utf-8")) for text in text_rows(batch)], pa.float64())
            yield pa.RecordBatch.from_arrays(
                [column.cast(kind.type) for column, kind in zip(batch.columns, schema)] + [scores], schema=schema)

    return docs.mapInArrow(score, result)
