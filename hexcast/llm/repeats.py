"""Passages that occur more than once in a corpus, found by seed and extend, and their removal.

Seeds: every run of ``window`` words chooses the 8-word anchor with the smallest hash in it, so equal
runs choose the same anchor, and neighbouring runs mostly share one.  Documents meet on equal anchors.
Extension: an anchor's *zone* is all the text, left and right, covered by the runs that chose it.
Zones that are equal as a whole repeat in full with one comparison; where only the anchor is shared,
the runs inside the zones are compared one by one, which gives the exact ends of the match.
No pair of occurrences is ever formed: equal zones and equal runs are counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_workspace
from .words import Spans, batches_of, hash_words, text_rows

ANCHOR_WORDS = 8
_LOW = np.uint64(0xFFFFFFFF)
_ZONE = pa.schema([("anchor", pa.int64()), ("zone", pa.int64()), ("row", pa.int64()),
                   ("start", pa.int32()), ("runs", pa.int32())])
_RUN = pa.schema([("anchor", pa.int64()), ("run", pa.int64()), ("row", pa.int64()),
                  ("start", pa.int32()), ("asked", pa.bool_())])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def zones(spans: Spans, window: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, zone hash, first run and number of runs for each anchor chosen in a text."""
    if spans.size < window:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    grams = spans.windows(ANCHOR_WORDS)
    # The place in the low bits makes the last of equal hashes win, whatever surrounds the run.
    ranked = (grams & ~_LOW) | (_LOW - np.arange(len(grams), dtype=np.uint64))
    chosen = (_LOW - (_smallest(ranked, window - ANCHOR_WORDS + 1) & _LOW)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    runs = np.diff(np.r_[first, len(chosen)])
    at = chosen[first]
    zone = spans.hash(first, first + runs - 1 + window) + (at - first).astype(np.uint64)
    return grams[at], zone, first, runs


def _find_zones(window: int):
    def find(batches):
        for batch in batches:
            found = []
            rows = batch.column("row").to_pylist()
            for row, text in zip(rows, text_rows(batch), strict=True):
                words = text.split()
                if len(words) >= window:
                    anchor, zone, first, runs = zones(Spans(hash_words(words)), window)
                    found.append((anchor.view(np.int64), zone.view(np.int64), np.full(len(first), row), first, runs))
            if found:
                yield from batches_of(_ZONE, [dict(zip(_ZONE.names, map(np.concatenate, zip(*found)), strict=True))])
    return find


def _compare_runs(window: int):
    def compare(batches):
        for batch in batches:
            out: dict[str, list] = {name: [] for name in _RUN.names}
            for row, text, zones_of_row in zip(batch.column("row").to_pylist(), text_rows(batch),
                                               batch.column("asked_zones").to_pylist(), strict=True):
                spans = Spans(hash_words(text.split()))
                for zone in zones_of_row:
                    start = np.arange(zone["start"], zone["start"] + zone["runs"])
                    out["anchor"] += [zone["anchor"]] * len(start)
                    out["run"] += spans.hash(start, start + window).view(np.int64).tolist()
                    out["row"] += [row] * len(start)
                    out["start"] += start.tolist()
                    out["asked"] += [zone["asked"]] * len(start)
            yield from batches_of(_RUN, [out])
    return compare


def repeated_runs(keyed: DataFrame, window: int) -> DataFrame:
    """``(row, start, runs)``: from word ``start`` of a row on, this many runs of ``window`` words occur
    elsewhere too.  ``keyed`` has ``row`` (long) and ``text``."""
    spark = keyed.sparkSession
    by_anchor, by_zone = Window.partitionBy("anchor"), Window.partitionBy("anchor", "zone")
    shared = (keyed.mapInArrow(_find_zones(window), "anchor long, zone long, row long, start int, runs int")
              .withColumn("uses", F.count("*").over(by_anchor))
              .withColumn("mixed", F.min("zone").over(by_anchor) != F.max("zone").over(by_anchor))
              .where("uses > 1").drop("uses")
              .withColumn("copies", F.count("*").over(by_zone))
              .withColumn("place", F.row_number().over(by_zone.orderBy("row", "start"))))
    path = new_workspace(spark, "shared-anchors")
    shared.write.parquet(path)
    shared = spark.read.parquet(path)
    whole = shared.where("copies > 1").select("row", "start", "runs")
    # One occurrence stands for all equal zones; the zones without an equal ask for their single runs.
    asked = (shared.where("mixed AND place = 1")
             .groupBy("row").agg(F.collect_list(F.struct(
                 "anchor", "start", "runs", F.expr("copies = 1").alias("asked"))).alias("asked_zones")))
    runs = keyed.join(asked, "row").mapInArrow(
        _compare_runs(window), "anchor long, run long, row long, start int, asked boolean")
    single = (runs.withColumn("copies", F.count("*").over(Window.partitionBy("anchor", "run")))
              .where("copies > 1 AND asked").select("row", "start", F.lit(1).alias("runs")))
    return whole.union(single)


def _remove(window: int, schema: pa.Schema):
    def remove(batches):
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(text_rows(batch), batch.column("_runs").to_pylist(), strict=True):
                words = text.split()
                n_words.append(len(words))
                if spans:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, [span["start"] for span in spans], 1)
                    np.add.at(edges, [span["start"] + span["runs"] - 1 + window for span in spans], -1)
                    stays = np.cumsum(edges[:-1]) == 0
                    words = [word for word, stay in zip(words, stays.tolist(), strict=True) if stay]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8"))
            own = {"n_words": n_words, "n_removed": n_removed, "kept_text": kept}
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[field.name], field.type) if field.name in own else batch.column(field.name).cast(field.type)
                 for field in schema], schema=schema)
    return remove


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with n_words, n_removed and kept_text: its words without those that lie in a run of
    ``window`` words that also starts anywhere else, in the same text or another, joined by one space.

    All runs are judged on the texts as given, so no occurrence of a repeat is spared.  Null and empty
    texts have no words.  Repeated rows are repeats of each other.  Other columns are kept; those named
    like a result are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import LongType, StringType, StructType

    results = ("n_words", "n_removed", "kept_text")
    docs = docs.select(*(name for name in docs.columns if name not in results))
    key = F.xxhash64("doc_id", "text")
    spans = (repeated_runs(docs.select(key.alias("row"), "text"), window)
             .groupBy("row").agg(F.collect_set(F.struct("start", "runs")).alias("_runs"))
             .withColumnRenamed("row", "_row"))
    schema = StructType(list(docs.schema)).add("n_words", LongType()).add("n_removed", LongType()).add("kept_text", StringType())
    return (docs.withColumn("_row", key).join(spans, "_row", "left").drop("_row")
            .mapInArrow(_remove(window, to_arrow_schema(schema)), schema))
