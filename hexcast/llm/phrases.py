"""Phrases whose words occur together more often than apart, by best-first branch-and-bound growth.

A phrase p scores at most f(p) / (f(its first word) + f(p)), and so does every phrase that grows out of it.  Growth
starts with all pairs of frequent words.  Only phrases whose bound reaches a language's current threshold are open: all
phrases one word longer, to either side, are counted for them.  That settles every phrase above the threshold, its own
score and whether a longer one replaces it.  While a language has too few settled phrases, its threshold falls to the
next best part of the frontier.  Each step of growth reads the corpus once for all languages.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_workspace
from .sieve import may_pass, sieve
from .words import batches_of, hash_words, mix, text_rows

#: Bits of the tables that tell which words are frequent and which phrases are open.
BITS = 26
#: Bytes of text that are split into words at a time; a longer text is a part of its own.
PART = 4 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r", b"\n" * 10)
_USES = pa.schema([("lang", pa.string()), ("key", pa.int64()), ("phrase", pa.string()), ("uses", pa.int64())])
_PAIR = pa.schema([("left", pa.int64()), ("right", pa.int64()), ("key", pa.int64()), ("uses", pa.int64())])
_USES_SQL = "lang string, key long, phrase string, uses long"


def _parts(batches):
    """The words of texts of one language, with a full stop wherever no phrase can go on."""
    for batch in batches:
        waiting: dict[str, list[bytes]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)
        for lang, text in zip(batch.column("lang").to_pylist(), text_rows(batch), strict=True):
            if sizes[lang] and sizes[lang] + len(text) > PART:
                yield lang, _split(waiting.pop(lang))
                sizes[lang] = 0
            waiting[lang].append(text)
            sizes[lang] += len(text)
        for lang, texts in waiting.items():
            yield lang, _split(texts)


def _split(texts: list[bytes]) -> list[bytes]:
    return b"\n".join(texts).lower().translate(_BREAKS).replace(b"\n", b" . ").split()


def _longer(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(keys * _STEP + words)


def _keys(lang: str, words: list[bytes]) -> np.ndarray:
    return _longer(hash_words([lang.encode()]), hash_words(words))


def _uses(lang: str, words: list[bytes], keys: np.ndarray, starts: np.ndarray, length: int) -> dict:
    """Counts of the distinct phrases that start at some places."""
    distinct, first, uses = np.unique(keys[starts], return_index=True, return_counts=True)
    places = starts[first].tolist()
    texts = [words[at] for at in places] if length == 1 else [b" ".join(words[at:at + length]) for at in places]
    return {"lang": [lang] * len(places), "key": distinct.view(np.int64), "phrase": texts, "uses": uses}


def _count_words(batches):
    """Counts of words, and under the empty phrase the number of all words."""
    for lang, words in _parts(batches):
        keys = _keys(lang, words)
        starts = np.flatnonzero(keys != _keys(lang, [b"."])[0])
        yield from batches_of(_USES, [_uses(lang, words, keys, starts, 1),
                                      {"lang": [lang], "key": [0], "phrase": [""], "uses": [len(starts)]}])


def _known(lang: str, words: list[bytes], frequent: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """The words' keys, and where they are frequent words."""
    keys = _keys(lang, words)
    return keys, may_pass(frequent.value, keys) & (keys != _keys(lang, [b"."])[0])


def _count_pairs(frequent: Broadcast):
    """Counts of all pairs of frequent words, which are known by their keys here: most pairs are rare."""
    def count(batches):
        for lang, words in _parts(batches):
            single, known = _known(lang, words, frequent)
            starts = np.flatnonzero(known[:-1] & known[1:])
            keys, first, uses = np.unique(_longer(single[starts], single[starts + 1]), return_index=True, return_counts=True)
            places = starts[first]
            yield from batches_of(_PAIR, [{"left": single[places].view(np.int64), "right": single[places + 1].view(np.int64),
                                           "key": keys.view(np.int64), "uses": uses}])
    return count


def _count_phrases(frequent: Broadcast, growing: dict[int, Broadcast]):
    """Counts of phrases of frequent words that grow out of open ones, by length."""
    def count(batches):
        for lang, words in _parts(batches):
            single, fits = _known(lang, words, frequent)
            keys, known = single, fits
            for length in range(2, max(growing) + 1):
                shorter, fits = keys, fits[:-1] & known[length - 1:]
                keys = _longer(shorter[:-1], single[length - 1:])
                if length in growing:
                    starts, table = np.flatnonzero(fits), growing[length].value
                    starts = starts[may_pass(table, shorter[starts]) | may_pass(table, shorter[starts + 1])]
                    yield from batches_of(_USES, [_uses(lang, words, keys, starts, length)])
    return count


def _summed(counts: DataFrame, least_uses: int, path: str) -> DataFrame:
    counts.groupBy("lang", "key", "phrase").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= least_uses).write.parquet(path)
    return counts.sparkSession.read.parquet(path)


def _exact(value: str):
    return F.col(value).cast("decimal(20,0)")


def _scored(phrases: DataFrame, uses: DataFrame) -> DataFrame:
    """``phrases`` with l, r and score of their weakest cut; those with a cut that isn't counted can't reach the threshold."""
    words = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("left"),
        F.array_join(F.slice(words, k + 1, F.size(words)), " ").alias("right")))
    part = [uses.select("lang", F.col("phrase").alias(side), F.col("uses").alias(name)) for side, name in (("left", "l"), ("right", "r"))]
    each = (phrases.select("lang", "key", "phrase", "uses", F.inline(cuts))
            .join(part[0], ["lang", "left"], "left").join(part[1], ["lang", "right"], "left")
            .withColumn("a", _exact("uses")).withColumn("parts", _exact("l") + _exact("r"))
            .withColumn("score", F.expr("(a * CAST(2000000 AS DECIMAL(7,0))) DIV parts")))
    return (each.groupBy("lang", "key", "phrase", "uses")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.every(F.col("score").isNotNull()).alias("whole"))
            .where("whole").select("lang", "key", "phrase", "uses", "cut.l", "cut.r", "cut.score"))


def _best(scored: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language with their rank."""
    order = [F.desc("score"), F.desc("uses"), F.asc("phrase")]
    # Ranked in shares first, so that no task sorts all phrases of a language.
    share = F.pmod("key", F.lit(int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    first = (scored.withColumn("share", share)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= most))
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)


def _open(phrases: DataFrame, words: DataFrame, limits: DataFrame) -> DataFrame:
    """Phrases out of which one that reaches its language's threshold may still grow."""
    head = words.select("lang", F.col("phrase").alias("head"), F.col("uses").alias("head_uses"))
    bound = F.expr("(CAST(uses AS DECIMAL(20,0)) * CAST(2000000 AS DECIMAL(7,0))) DIV (CAST(uses AS DECIMAL(20,0)) + head_uses)")
    return (phrases.withColumn("head", F.substring_index("phrase", " ", 1)).join(head, ["lang", "head"]).join(limits, "lang")
            .where(bound >= F.col("least_score")).select("lang", "key", "phrase", "uses"))


def mine_phrases(docs: DataFrame, most: int = 2000, least_uses: int = 30, cover_percent: int = 80) -> DataFrame:
    """The ``most`` best phrases of 2 to 4 words for each language: lang, rank, phrase, a, l, r, n and score.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and these into words at spaces and tabs, with A-Z in lower case.
    ``a`` counts a phrase's occurrences inside pieces, ``l`` and ``r`` those of its two parts at the cut with the lowest score
    floor(2000000 * a / (l + r)), ``n`` all words of the language.  Phrases need ``least_uses`` occurrences; one that lies
    within a longer phrase with at least ``cover_percent`` of them is left out.  Ranks follow score, then ``a``, then the
    phrase's bytes.  A null language is ``und``; null and empty texts have no words; repeated rows count each time.
    Pairs, and phrases within a task, are told apart by 64-bit hashes.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = _summed(texts.mapInArrow(_count_words, _USES_SQL), least_uses, f"{folder}/words")
    totals = words.where("phrase = ''").select("lang", F.col("uses").alias("n"))
    words = words.where("phrase != ''")
    frequent = sieve(words, "key", BITS)

    def grown(name: str, growing: dict[int, Broadcast]) -> DataFrame:
        return _summed(texts.mapInArrow(_count_phrases(frequent, growing), _USES_SQL), least_uses, f"{folder}/{name}")

    left, right = (words.select(F.col("key").alias(side), F.col("phrase").alias(f"{side}_word"), *more) for side, more in (("left", ["lang"]), ("right", [])))
    (texts.mapInArrow(_count_pairs(frequent), "left long, right long, key long, uses long")
     .groupBy("left", "right").agg(F.max("key").alias("key"), F.sum("uses").alias("uses")).where(F.col("uses") >= least_uses)
     .join(left, "left").join(right, "right").select("lang", "key", F.concat_ws(" ", "left_word", "right_word").alias("phrase"), "uses")
     .write.parquet(f"{folder}/pairs"))
    pairs = spark.read.parquet(f"{folder}/pairs")
    _scored(pairs, words.unionByName(pairs)).write.parquet(f"{folder}/scored-pairs")
    ranked = spark.read.parquet(f"{folder}/scored-pairs")
    phrases, reach, waiting = pairs, 2 * most, totals.select("lang")
    while True:
        # The threshold is the score of the last of ``reach`` pairs; with fewer pairs everything is opened.
        limits = waiting.join(_best(ranked, reach).where(F.col("rank") == reach).select("lang", "score"), "lang", "left").select(
            "lang", F.coalesce("score", F.lit(0)).alias("least_score"))
        limits.write.parquet(f"{folder}/limits-{reach}")
        limits = spark.read.parquet(f"{folder}/limits-{reach}")
        triples = grown(f"triples-{reach}", {3: sieve(_open(pairs, words, limits), "key", BITS)})
        open_triples = _open(triples.where(F.size(F.split("phrase", " ")) == 3), words, limits)
        # Scores of four words also need their last three, which grow out of the open phrases' last two.
        ends = pairs.join(open_triples.select("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("phrase")), ["lang", "phrase"], "left_semi")
        longer = grown(f"longer-{reach}", {3: sieve(ends, "key", BITS), 4: sieve(open_triples, "key", BITS)})
        phrases = phrases.unionByName(triples).unionByName(longer).dropDuplicates(["lang", "phrase"])

        inside = F.array(F.expr("substring(phrase, instr(phrase, ' ') + 1)"), F.expr("substring_index(phrase, ' ', size(split(phrase, ' ')) - 1)"))
        covers = (phrases.select("lang", F.explode(inside).alias("phrase"), "uses").groupBy("lang", "phrase").agg(F.max("uses").alias("cover")))
        settled = (_scored(phrases, words.unionByName(phrases)).join(covers, ["lang", "phrase"], "left")
                   .where((F.coalesce("cover", F.lit(0)).cast("decimal(20,0)") * 100 < _exact("uses") * cover_percent)))
        _best(settled, most).write.parquet(f"{folder}/best-{reach}")
        best = spark.read.parquet(f"{folder}/best-{reach}")
        enough = best.join(limits, "lang").where((F.col("rank") == most) & (F.col("score") >= F.col("least_score")))
        waiting = limits.where("least_score > 0").join(enough, "lang", "left_anti").select("lang")
        if waiting.isEmpty():
            break
        reach *= 4
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("uses").alias("a"), "l", "r", "n", "score")
