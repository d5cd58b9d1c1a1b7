"""Log probabilities of texts by a hashed maximum-entropy model with a class-factored softmax.

A word's class is its ending, hashed to one of ``CLASSES``.  The class follows from the context in two choices, of
a group of classes and of the class within it, each by a softmax over ``GROUP`` outcomes.  Both have hashed features:
the word before, the word before that (a skip), and the endings of both.
Within its class a word has indicator features alone; their maximum-entropy solution is its relative
frequency, so that factor is counted and not descended to.  Both factors sum to one over all words and
one unseen word in each class.

Every task descends the gradient over the texts that it reads.  Each feature's weights are averaged over the
tasks by its uses there, and further rounds start from these means.  Word counts cover all training texts: the most frequent words are broadcast, and what a text holds
of all others meets its counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_workspace
from .words import batches_of, mix, text_rows

GROUP = 8
CLASSES = GROUP * GROUP
#: Rows of weights of each feature: one for the choice of a group, and one for the choice within each group.
CHOICES = 1 + GROUP
#: Least and most rows of weights for each of the three kinds of features; between, one for four known words.
FEATURES = 1 << 12, 1 << 16
ROUNDS = 3
#: The most frequent words whose counts are broadcast (2 MB, whatever the corpus holds).
FREQUENT_WORDS = 1 << 17
#: Tokens of one gradient step, and its rate.
STEP_TOKENS = 8192
RATE = 0.3
#: Texts are read in blocks of about so many bytes, whose tokens are handled together.
BLOCK_BYTES = 1 << 20
#: Longer words are hashed one by one.
LONG_WORD = 64
#: The bits of a word's number that hold its class.
_CLASS = np.uint64(CLASSES - 1)
_START = np.uint64(0x5354415254)
_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
#: Hashes of the endings of two words, ``CLASSES`` standing for no word.
_PAIRS = mix(np.arange(1, (CLASSES + 1) ** 2 + 1, dtype=np.uint64)).astype(np.int64)
_COUNT = pa.schema([("word", pa.int64()), ("uses", pa.int64())])
_CHANGES = pa.schema([("share", pa.int32()), ("rows", pa.binary()), ("uses", pa.binary()), ("changes", pa.binary())])
_CHANGES_SQL = "share int, rows binary, uses binary, changes binary"
_TEXT = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("row", pa.int64()), ("n_tokens", pa.int64()),
                   ("known", pa.int64()), ("words_log", pa.float64()), ("classes_log", pa.float64()), ("rare", pa.list_(pa.int64()))])


def blocks(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    """The batch's texts in runs of about ``BLOCK_BYTES``."""
    block, size = [], 0
    for text in text_rows(batch):
        block.append(text)
        size += len(text) + 1
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words of the texts, with an end after each text, and the place of each text's first token.

    A word's number is a hash whose lowest bits are its class, a hash of its last three bytes.  The end is the empty word.
    """
    joined = b"   " + b" ".join(texts).lower() + b"        "
    letters = np.frombuffer(joined, np.uint8)
    white = (letters == 32) | (letters - np.uint8(9) < 5)
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sizes = ends - starts

    eights = np.ndarray(len(letters) - 7, "<u8", joined, strides=(1,))
    hashes = mix((eights[starts] & _MASKS[np.minimum(sizes, 8)]) ^ mix(sizes.astype(np.uint64)))
    for at in range(8, LONG_WORD, 8):
        longer = np.flatnonzero(sizes > at)
        part = eights[starts[longer] + at] & _MASKS[np.minimum(sizes[longer] - at, 8)]
        hashes[longer] = mix(hashes[longer] ^ part)
    for word in np.flatnonzero(sizes > LONG_WORD):
        hashes[word] = xxhash.xxh3_64_intdigest(joined[starts[word]:ends[word]])
    endings = letters[ends - 1].astype(np.uint64)
    for back in (1, 2):
        endings |= np.where(sizes > back, letters[ends - 1 - back], 0).astype(np.uint64) << np.uint64(8 * back)

    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) + 2
    places = np.searchsorted(starts, text_ends) + np.arange(len(texts))
    words, is_word = np.zeros(len(starts) + len(texts), np.uint64), np.ones(len(starts) + len(texts), bool)
    is_word[places] = False
    words[is_word] = (hashes & ~_CLASS) | (mix(endings) & _CLASS)
    return words, np.r_[0, places[:-1] + 1]


def classes_of(words: np.ndarray) -> np.ndarray:
    return (words & _CLASS).astype(np.int64)


def contexts(words: np.ndarray, firsts: np.ndarray, rows: int) -> np.ndarray:
    """The three feature rows of each token, out of ``rows`` for each kind, a power of two."""
    def shifted(values: np.ndarray, start: int) -> np.ndarray:
        before = np.empty_like(values)
        before[1:] = values[:-1]
        before[firsts] = start
        return before

    before, ending = shifted(words, _START), shifted(classes_of(words), CLASSES)
    skipped, pair = shifted(before, _START), ending * (CLASSES + 1) + shifted(ending, CLASSES)
    last = rows - 1
    return np.stack([(before >> np.uint64(6)).astype(np.int64) & last, rows + ((skipped >> np.uint64(32)).astype(np.int64) & last),
                     2 * rows + (_PAIRS[pair] & last)])


def choices(features: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of weights and the outcomes of all tokens' choices of a group, then of those within the groups."""
    group, member = classes // GROUP, classes % GROUP
    first = features * CHOICES
    return np.concatenate([first, first + (1 + group)], axis=1), np.concatenate([group, member])


def _odds(weights: list[np.ndarray], places: np.ndarray, bias: np.ndarray, tokens: int, outcomes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The odds of each outcome (down) for each choice (across), and the logarithm of the chosen outcome's odds.

    ``places`` has the rows of weights of each kind; the first ``tokens`` choices are of groups.
    """
    logs = np.take(weights[0], places[0], axis=0)
    for kind in (1, 2):
        logs += np.take(weights[kind], places[kind], axis=0)
    logs[:tokens] += bias[0]
    logs[tokens:] += np.take(bias, 1 + outcomes[:tokens], axis=0)
    if max(logs.max(), -logs.min()) > 60:  # Their exponentials might leave single precision.
        logs -= logs.max(axis=1, keepdims=True)
    chosen = logs.ravel()[np.arange(0, logs.size, GROUP) + outcomes]
    return np.exp(logs.T, order="C"), chosen


def log_likelihoods(weights: np.ndarray, bias: np.ndarray, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The log10 probability of each token's class."""
    rows, outcomes = choices(features, classes)
    odds, chosen = _odds([weights] * 3, rows, bias, len(classes), outcomes)
    logs = (chosen - np.log(odds.sum(axis=0))).astype(np.float64)
    return (logs[:len(classes)] + logs[len(classes):]) / np.log(10)


def distinct_rows(rows: np.ndarray, scratch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows and the place of each row among them, without sorting; ``scratch`` has a cell for any row."""
    each = np.arange(len(rows), dtype=np.int32)
    scratch[rows] = each
    last = np.take(scratch, rows)
    chosen = np.flatnonzero(last == each)
    each[chosen] = np.arange(len(chosen), dtype=np.int32)
    return np.take(rows, chosen), np.take(each, last).astype(np.int64)


def descend(table: np.ndarray, bias: np.ndarray, features: np.ndarray, classes: np.ndarray, uses: np.ndarray, scratch: np.ndarray) -> None:
    """One adaptive gradient step for the likelihood of some tokens' classes.

    Each row of ``table`` has the weights of ``GROUP`` outcomes and then the sums of their squared slopes.  It is read and
    written once in a step, whatever the number of tokens that use it.  ``uses`` counts the uses of each row.
    """
    rows, outcomes = choices(features, classes)
    parts = np.split(table, 3)
    rows -= np.arange(3)[:, None] * len(parts[0])
    distinct, places = zip(*(distinct_rows(kind, scratch) for kind in rows), strict=True)
    held = [np.take(part, kind, axis=0) for part, kind in zip(parts, distinct, strict=True)]
    odds, _ = _odds([kind[:, :GROUP].copy() for kind in held], places, bias, len(classes), outcomes)
    odds /= odds.sum(axis=0)
    odds.ravel()[outcomes * len(outcomes) + np.arange(len(outcomes))] -= 1
    slopes = odds.astype(np.float64)
    for part, used, kind, place, values in zip(parts, np.split(uses, 3), distinct, places, held, strict=True):
        total = np.array([np.bincount(place, slope, len(kind)) for slope in slopes], np.float32).T.copy()
        squares = total * total
        squares += values[:, GROUP:]
        values[:, GROUP:] = squares
        squares += np.float32(1)
        total *= np.float32(RATE)
        total /= np.sqrt(squares, out=squares)
        values[:, :GROUP] -= total
        # As single items, rows are written several times faster.
        item = f"V{values.itemsize * values.shape[1]}"
        part.view(item)[:, 0][kind] = values.view(item)[:, 0]
        used[kind] += np.bincount(place)


def _summed(parts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(parts).group_by("word", use_threads=False).aggregate([("uses", "sum")]).rename_columns(_COUNT.names)


def _count_words(batches):
    parts, size = [], 0
    for batch in batches:
        for block in blocks(batch):
            counts = pc.value_counts(pa.array(tokens(block)[0].view(np.int64)))
            parts.append(pa.Table.from_arrays(counts.flatten(), schema=_COUNT))
            size += len(counts)
            if size > 2_000_000:
                parts = [_summed(parts)]
                size = len(parts[0])
                if size > 1_000_000:
                    yield from parts[0].to_batches()
                    parts, size = [], 0
    if parts:
        yield from _summed(parts).to_batches()


def _train(start, shares: int):
    def train(batches):
        first, bias = start.value
        table = np.empty((len(first), 2 * GROUP), np.float32)
        table[:, :GROUP], table[:, GROUP:] = first, 0
        uses, scratch = np.zeros(len(table), np.int32), np.zeros(len(table) // 3, np.int32)
        features, classes = np.zeros((3, 0), np.int64), np.zeros(0, np.int64)

        def step(part: slice) -> None:
            descend(table, bias, features[:, part], classes[part], uses, scratch)

        for batch in batches:
            for block in blocks(batch):
                words, firsts = tokens(block)
                features = np.concatenate([features, contexts(words, firsts, len(table) // CHOICES // 3)], axis=1)
                classes = np.concatenate([classes, classes_of(words)])
                whole = len(classes) // STEP_TOKENS * STEP_TOKENS
                for at in range(0, whole, STEP_TOKENS):
                    step(slice(at, at + STEP_TOKENS))
                features, classes = features[:, whole:], classes[whole:]
        if len(classes):
            step(slice(None))
        rows = np.flatnonzero(uses)
        rows = rows[np.argsort(rows % shares, kind="stable")]
        for part in np.split(rows, np.flatnonzero(np.diff(rows % shares)) + 1):
            if len(part):
                changes = np.take(table, part, axis=0)[:, :GROUP] - np.take(first, part, axis=0)
                yield from batches_of(_CHANGES, [_packed(part[0] % shares, part // shares, uses[part], changes)])
    return train


def _packed(share: int, places: np.ndarray, uses: np.ndarray, changes: np.ndarray) -> dict:
    """Changes of a share's rows, each in steps of a 127th of its greatest one; places as gaps, which compress well."""
    steps = np.maximum(np.abs(changes).max(axis=1), 1e-30) / 127
    return {"share": [share], "rows": [np.diff(places, prepend=0).astype(np.int32).tobytes()], "uses": [uses.astype(np.int32).tobytes()],
            "changes": [steps.astype(np.float32).tobytes() + np.rint(changes / steps[:, None]).astype(np.int8).tobytes()]}


def _unpacked(rows: bytes, changes: bytes) -> tuple[np.ndarray, np.ndarray]:
    places = np.cumsum(np.frombuffer(rows, np.int32))
    steps = np.frombuffer(changes, np.float32, len(places))
    return places, np.frombuffer(changes, np.int8, offset=4 * len(places)).reshape(-1, GROUP) * steps[:, None]


def _mean_changes(size: int, shares: int):
    """Means of the tasks' changes to each row of weights, by its uses in the tasks."""
    def mean(batches):
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for share, rows, uses, changes in zip(*batch.columns, strict=True):
                share, uses = share.as_py(), np.frombuffer(uses.as_py(), np.int32)
                held = -(-(size - share) // shares)
                total, weight = sums.setdefault(share, (np.zeros((held, GROUP)), np.zeros(held, np.int64)))
                places, changes = _unpacked(rows.as_py(), changes.as_py())
                total[places] += changes * uses[:, None].astype(float)
                weight[places] += uses
        for share, (total, weight) in sums.items():
            places = np.flatnonzero(weight)
            yield from batches_of(_CHANGES, [_packed(share, places, np.ones(len(places)), total[places] / weight[places, None])])
    return mean


def _fit(training: DataFrame, bias: np.ndarray, size: int) -> np.ndarray:
    """Weights after ``ROUNDS`` rounds; each starts from the mean of the last, by the uses of each row.

    Weights are sent out in half precision.  Tasks return their changes alone, in one byte each and in as many shares as
    there are shuffle partitions.
    """
    context = training.sparkSession.sparkContext
    shares = int(training.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weights = np.zeros((3 * size * CHOICES, GROUP), np.float16)
    for _ in range(ROUNDS):
        start = context.broadcast((weights, bias))
        means = (training.mapInArrow(_train(start, shares), _CHANGES_SQL).repartition(F.col("share"))
                 .mapInArrow(_mean_changes(len(weights), shares), _CHANGES_SQL).toArrow())
        start.destroy()
        weights = weights.copy()
        for share, rows, _, changes in zip(*(column.to_pylist() for column in means.columns), strict=True):
            places, changes = _unpacked(rows, changes)
            weights[share + shares * places] += changes.astype(np.float16)
    return weights


def _score(model):
    def score(batches):
        weights, bias, class_size, frequent, logs = model.value
        weights = weights.astype(np.float32)
        for batch in batches:
            done = 0
            for block in blocks(batch):
                words, firsts = tokens(block)
                classes, features = classes_of(words), contexts(words, firsts, len(weights) // CHOICES // 3)
                likely = -class_size[classes]
                for at in range(0, len(words), STEP_TOKENS):
                    part = slice(at, at + STEP_TOKENS)
                    likely[part] += log_likelihoods(weights, bias, features[:, part], classes[part])
                place = np.minimum(np.searchsorted(frequent, words), max(0, len(frequent) - 1))
                found = frequent[place] == words if len(frequent) else np.zeros(len(words), bool)
                words_log = np.zeros(len(words))
                words_log[found] = logs[place[found]]
                n_tokens, known = np.diff(firsts, append=len(words)), np.add.reduceat(found.astype(np.int64), firsts)
                rare = pa.ListArray.from_arrays(np.r_[0, np.cumsum(n_tokens - known)].astype(np.int32), words[~found].view(np.int64))
                yield from batches_of(_TEXT, [{name: batch.column(name).slice(done, len(block)) for name in _TEXT.names[:3]} | {
                    "n_tokens": n_tokens, "known": known, "words_log": np.add.reduceat(words_log, firsts),
                    "classes_log": np.add.reduceat(likely, firsts), "rare": rare}])
                done += len(block)
    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores all texts by a model of those for which ``held_out`` is false.

    One row per document: doc_id, held_out, n_tokens, n_known (tokens that occur in training texts),
    train_tokens, base_score (log10 probability by add-one word frequencies) and score (by the model).
    Tokens are the words, A-Z in lower case, and one end.  Null and empty texts are an end alone;
    repeated rows are scored alike.  Without training texts all tokens are unknown.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", held_out.alias("held_out"), F.xxhash64("doc_id", "text").alias("row"), "text")
    training = keyed.where("NOT held_out").select("text")
    folder = new_workspace(spark, "language-model")
    (training.mapInArrow(_count_words, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
     .write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")

    sizes = np.zeros((2, CLASSES))
    for row in words.groupBy(F.col("word").bitwiseAND(CLASSES - 1).alias("class")).agg(F.sum("uses").alias("uses"), F.count("*").alias("words")).collect():
        sizes[:, row["class"]] = row.uses, row.words
    n, v = sizes.sum(axis=1)
    shares = ((sizes[0] + 1) / (n + CLASSES)).reshape(GROUP, GROUP)
    bias = np.log(np.r_[shares.sum(axis=1, keepdims=True).T, shares]).astype(np.float32)
    weights = _fit(training, bias, int(np.clip(1 << int(np.log2(v / 4 + 1)), *FEATURES)))
    top = words.orderBy(F.desc("uses"), "word").limit(FREQUENT_WORDS).select("word", "uses").toPandas()
    frequent = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    model = spark.sparkContext.broadcast((weights, bias, np.log10(sizes.sum(axis=0) + 1), frequent[order],
                                          np.log10(top["uses"].to_numpy(float)[order] + 1)))
    keyed.mapInArrow(_score(model), "doc_id long, held_out boolean, row long, n_tokens long, known long, "
                     "words_log double, classes_log double, rare array<long>").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    rare = (texts.dropDuplicates(["row"]).select("row", F.explode("rare").alias("word")).join(words, "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("uses") + 1)).alias("rare_log")))
    log = F.col("words_log") + F.coalesce("rare_log", F.lit(0.0))
    return (texts.drop("rare").join(rare, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(int(n)).cast("long").alias("train_tokens"),
                    (log - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
                    (log + F.col("classes_log")).alias("score")))
