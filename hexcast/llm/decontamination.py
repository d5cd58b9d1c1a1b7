"""Benchmark items that occur in training texts, by an inverted index with block maxima.

An item of more than 64 words is known by its answer and the sentences before it: a text may quote its
background without giving it away.  Items are cut into parts of at most 64 words and indexed with BM25
impacts, as shares of the part's score for itself.  Every training text is cut into overlapping passages that hold any such part
whole, and each passage is a query for all parts above a share.  A passage is given up as soon as the
largest impacts of its words can't reach it, then every block of parts whose maxima can't; only the rest
is scored.  A retrieved part counts once its words of the question and of the answer lie in the passage,
and an item is found once all its parts count in neighbouring passages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Spans, batches_of, hash_words, text_rows

PART_WORDS = 64
#: Words, at least, by which an item of more than one part is known.
CLUE_WORDS = 16
#: Items indexed and broadcast at a time; more items take further passes over the texts.
ITEMS_PER_PASS = 20_000
#: Cells of the largest table of text halves by blocks; longer texts are gone through in sections.
_TABLE_CELLS = 1 << 20
_SHINGLE = 5
_BLOCK_PARTS = 8
_K1, _B = 1.2, 0.75
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")
#: White space and all ASCII signs but digits and letters separate words.
_SEPARATE = bytes(byte if chr(byte).isalnum() or byte > 127 else 32 for byte in range(256))
_HIT = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("score", pa.float64()),
                  ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])


def plain_words(text: str) -> list[bytes]:
    """Lower-case words without punctuation."""
    return text.lower().encode("utf-8").translate(_SEPARATE).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's last sentence is its answer; an item of one sentence is all question.

    The question of a long item is the sentences just before the answer, as many as make it known.
    """
    sentences = [words for part in _SENTENCE.split(text) if (words := plain_words(part))]
    if len(sentences) < 2:
        return (sentences or [[]])[0], []
    *before, answer = sentences
    if sum(map(len, sentences)) > PART_WORDS:
        question = before.pop()
        while before and len(question) + len(answer) < CLUE_WORDS:
            question = before.pop() + question
        return question, answer
    return [word for words in before for word in words], answer


class Part:
    """Up to ``PART_WORDS`` words of an item, and how far a passage covers them."""

    def __init__(self, item: int, question: list[bytes], answer: list[bytes], first: bool = True, last: bool = True):
        self.item, self.words, self.first, self.last = item, question + answer, first, last
        self.size = min(_SHINGLE, max(1, len(question)))
        self.question = Spans(hash_words(question)).windows(self.size) if question else np.zeros(0, np.uint64)
        self.answer = frozenset(answer)

    def overlap(self, passage: list[bytes]) -> tuple[float, float]:
        """Shares of the question's words that lie in shared word runs, and of the answer's words."""
        question = 1.0
        if len(self.question):
            shared = np.isin(self.question, Spans(hash_words(passage)).windows(self.size))
            covered = np.convolve(shared, np.ones(self.size)) > 0
            question = float(covered.mean())
        return question, len(self.answer.intersection(passage)) / len(self.answer) if self.answer else 1.0


def cut_items(items: list[tuple[int, str]]) -> list[Part]:
    parts = []
    for item, text in items:
        question, answer = question_and_answer(text)
        size = len(question) + len(answer)
        last = max(0, size - PART_WORDS)
        for at in [*range(0, last, PART_WORDS), last] if size else []:
            end = at + PART_WORDS
            parts.append(Part(item, question[at:end], answer[max(0, at - len(question)):max(0, end - len(question))],
                              at == 0, at == last))
    return parts


class Usage(NamedTuple):
    """Over all parts of a benchmark: their number, their words in total, and how many parts hold each word."""
    parts: int
    words: int
    found: dict[bytes, int]


class Index:
    """Postings by word, in blocks of neighbouring parts with the largest impact of each block.

    ``share`` is the least share of its own score with which a part is retrieved.  Words weigh by ``usage``, so a part
    scores the same whichever others are indexed with it.
    """

    def __init__(self, parts: list[Part], share: float, usage: Usage):
        self.parts, self.share = parts, share
        self.vocabulary: dict[bytes, int] = {}
        rows = []
        for number, part in enumerate(parts):
            for word in part.words:
                rows.append((self.vocabulary.setdefault(word, len(self.vocabulary)), number))
        pairs, uses = np.unique(np.array(rows, np.int64).reshape(-1, 2), axis=0, return_counts=True)
        word, self.part = pairs.T
        found = np.array([usage.found[known] for known in self.vocabulary], float)
        idf = np.log1p((usage.parts - found + 0.5) / (found + 0.5))
        length = np.array([len(part.words) for part in parts], float)
        damp = _K1 * (1 - _B + _B * length * usage.parts / max(1, usage.words))
        impact = idf[word] * uses * (_K1 + 1) / (uses + damp[self.part])
        self.impact = impact / np.bincount(self.part, impact, len(parts))[self.part]
        # A part's most common words can't reach half the share; its other words must bring the rest.
        order = np.lexsort((-found[word], self.part))
        sums = np.cumsum(self.impact[order])
        before = np.r_[0.0, sums][np.searchsorted(self.part[order], self.part[order])]
        common = np.zeros(len(word), bool)
        common[order] = sums - before <= share / 2
        rest = share - np.bincount(self.part, self.impact * common, len(parts))[self.part]
        limit = np.where(common, 0, self.impact / rest + 1e-9)
        self.blocks = -(-len(parts) // _BLOCK_PARTS)
        first = np.flatnonzero(np.r_[True, (np.diff(word) != 0) | (np.diff(self.part // _BLOCK_PARTS) != 0)][:len(word)])
        self.block = self.part[first] // _BLOCK_PARTS
        self.bounds = np.r_[first, len(word)]
        self.block_limit = np.maximum.reduceat(limit, first) if len(first) else np.zeros(0)
        self.word_blocks = np.searchsorted(word[first], np.arange(len(self.vocabulary) + 1))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))

    @staticmethod
    def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sizes = ends - starts
        return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())

    def open_blocks(self, numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Passages of a text, by their first word, with the blocks whose maxima reach the share there.

        A section of the text is looked at together with the half passage that follows it.
        """
        section = max(1, _TABLE_CELLS // max(1, self.blocks)) * PART_WORDS
        for start in range(0, len(numbers), section):
            for at, blocks in self._open_in(numbers[start:start + section + PART_WORDS], section // PART_WORDS):
                yield start + at, blocks

    def _open_in(self, numbers: np.ndarray, passages: int) -> list[tuple[int, np.ndarray]]:
        known = np.flatnonzero(numbers >= 0)
        if not len(known):
            return []
        # Each half of a passage counts a word once; two neighbouring halves bound the passage's score.
        half, number = np.divmod(np.unique(known // PART_WORDS * len(self.vocabulary) + numbers[known]),
                                 len(self.vocabulary))
        starts, ends = self.word_blocks[number], self.word_blocks[number + 1]
        entries = self._ranges(starts, ends)
        halves = len(numbers) // PART_WORDS + 2
        limits = np.bincount(np.repeat(half, ends - starts) * self.blocks + self.block[entries],
                             self.block_limit[entries], halves * self.blocks).reshape(halves, self.blocks)
        reached = (limits[:-1] + limits[1:] >= 1)[:passages]
        return [(int(at) * PART_WORDS, np.flatnonzero(reached[at])) for at in np.flatnonzero(reached.any(axis=1))]

    def retrieve(self, words: np.ndarray, blocks: np.ndarray) -> list[tuple[int, float]]:
        """The parts of these blocks that a passage scores with at least the share of their own score."""
        words = np.unique(words[words >= 0])
        entries = self._ranges(self.word_blocks[words], self.word_blocks[words + 1])
        entries = entries[np.isin(self.block[entries], blocks)]
        postings = self._ranges(self.bounds[entries], self.bounds[entries + 1])
        scores = np.bincount(self.part[postings], self.impact[postings])
        return [(int(part), float(scores[part])) for part in np.flatnonzero(scores >= self.share)]

    def search(self, text: str, overlap: float):
        """Yields (item, first word of the passage, score, question and answer overlap)."""
        words = plain_words(text)
        found: dict[int, tuple] = {}
        for start, blocks in self.open_blocks(self.numbers(words)):
            end = start + 2 * PART_WORDS
            for part, score in self.retrieve(self.numbers(words[start:end]), blocks):
                question, answer = self.parts[part].overlap(words[start:end])
                if question < overlap or answer < overlap:
                    continue
                hit = (start, score, question, answer)
                if not self.parts[part].first:
                    if part - 1 not in found or start - found[part - 1][0] > 2 * PART_WORDS:
                        continue
                    first, *least = found[part - 1][1]
                    hit = (first, *map(min, hit[1:], least))
                found[part] = start, hit
                if self.parts[part].last:
                    yield self.parts[part].item, *hit


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pass and word, the parts that hold it; the null word stands for all parts and their words."""
    schema = pa.schema([("pass", pa.int64()), ("word", pa.binary()), ("parts", pa.int64()), ("words", pa.int64())])
    for batch in batches:
        parts, words = Counter(), Counter()
        for number, text in zip(batch.column("pass").to_pylist(), text_rows(batch)):
            for part in cut_items([(0, text.decode("utf-8"))]):
                parts.update((number, word) for word in {None, *part.words})
                words[number, None] += len(part.words)
        yield from batches_of(schema, [{"pass": [number for number, _ in parts], "word": [word for _, word in parts],
                                        "parts": list(parts.values()), "words": [words[key] for key in parts]}])


def _indexes(benchmark: DataFrame, share: float, least_words: int):
    """Broadcast indexes of at most about ``ITEMS_PER_PASS`` items each; words are counted over all items once."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    passes = -(-items.count() // ITEMS_PER_PASS)
    if not passes:
        return
    items = items.withColumn("pass", F.pmod(F.xxhash64("text"), F.lit(passes)))
    counts = (items.mapInArrow(_count_words, "pass long, word binary, parts long, words long").groupBy("word")
              .agg(F.sum("parts").alias("parts"), F.sum("words").alias("words"), F.collect_set("pass").alias("passes")).persist())
    total = counts.where("word IS NULL").first()
    for number in range(passes if total else 0):
        found = {bytes(row.word): row.parts for row in counts.where(F.col("word").isNotNull() & F.array_contains("passes", number)).collect()}
        rows = items.where(F.col("pass") == number).orderBy("item_id", "text").collect()
        known = [(row.item_id, row.text) for row in rows if len(plain_words(row.text)) >= least_words]
        yield benchmark.sparkSession.sparkContext.broadcast(Index(cut_items(known), share, Usage(total.parts, total.words, found)))
    counts.unpersist()


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.6, overlap: float = 0.8,
                         least_words: int = _SHINGLE) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, start (first word of the best
    passage), score (share of the item part's own BM25 score), question_overlap and answer_overlap.

    ``benchmark`` has item_id and text.  Null and empty texts and items match nothing, repeated rows
    match like any other, and an empty benchmark finds nothing.  Items of fewer than ``least_words`` words, such as
    "Yes.", stand in any text and match nothing.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start long, score double, "
                                                  "question_overlap double, answer_overlap double")
    for index in _indexes(benchmark, share, least_words):
        def search(batches, index=index):
            for batch in batches:
                best: dict[tuple, tuple] = {}
                for place, text in enumerate(text_rows(batch)):
                    for item, *hit in index.value.search(text.decode("utf-8"), overlap):
                        if hit[1] > best.get((place, item), (0, 0.0))[1]:
                            best[place, item] = tuple(hit)
                docs_here = batch.column("doc_id").to_pylist()
                rows = [(docs_here[place], item, *hit) for (place, item), hit in best.items()]
                yield from batches_of(_HIT, [dict(zip(_HIT.names, zip(*rows, strict=True), strict=True))] if rows else [])
        found = found.union(docs.select("doc_id", "text").mapInArrow(search, found.schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.6, overlap: float = 0.8,
                      least_words: int = _SHINGLE) -> DataFrame:
    """``docs`` without the documents in which a benchmark item is found; rows and columns stay as they are."""
    for index in _indexes(benchmark, share, least_words):
        def clean(batches, index=index):
            for batch in batches:
                keep = [next(index.value.search(text.decode("utf-8"), overlap), None) is None
                        for text in text_rows(batch)]
                yield batch.filter(pa.array(keep, pa.bool_()))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs
