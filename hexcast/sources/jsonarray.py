"""One large JSON array of objects, read by many tasks.

The text is read in pieces that each end with a closing brace, wherever its lines end.  Whether a piece
begins inside a string, and how deeply nested, depends on all text before it.  So each part of the file is
followed once for both cases, which tells where every part begins, and then cut into its elements.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def follow(pieces: pa.Array, inside: bool, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the text is inside a string, and its depth, after each piece and the brace that ends it."""
    text = pc.replace_substring_regex(pieces, r"(?s)\\.", "")
    after = (np.cumsum(pc.count_substring(text, '"').to_numpy(zero_copy_only=False)) + inside) % 2 == 1
    before = np.concatenate(([inside], after[:-1]))
    opened = pc.binary_join_element_wise(pa.array(np.where(before, b'"', b"").tolist(), pa.binary()), text, b"")
    plain = pc.replace_substring_regex(opened, r'"[^"]*("|$)', "")
    change = sum(pc.count_substring(plain, mark).to_numpy(zero_copy_only=False).astype(np.int64) * step
                 for mark, step in (("{", 1), ("[", 1), ("]", -1)))
    return after, depth + np.cumsum(change - ~after)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For one part of the file: its size, and how it ends if it begins outside or inside a string."""
    start, size, ends = None, 0, [(False, 0), (True, 0)]
    for batch in batches:
        if batch.num_rows:
            start = batch.column(0)[0].as_py() if start is None else start
            pieces = batch.column(1)
            size += pc.sum(pc.binary_length(pieces)).as_py() + len(pieces)
            followed = [follow(pieces, *end) for end in ends]
            ends = [(bool(inside[-1]), int(depth[-1])) for inside, depth in followed]
    if start is not None:
        row = {"start": start, "size": size, "inside": [end[0] for end in ends], "depth": [end[1] for end in ends]}
        yield pa.RecordBatch.from_pylist([row])


def _cut(states: dict[int, tuple[bool, int]]):
    """Cuts a part of the file after each element.  The first and the last text may lack a piece."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, number, held = None, 0, []

        def rows(texts: list[bytes], edge: list[bool]) -> pa.RecordBatch:
            numbers = pa.array(range(number, number + len(texts)), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([start] * len(texts), pa.int64()), numbers, pa.array(edge, pa.bool_()),
                                               pa.array(texts, pa.binary())], ["start", "number", "edge", "text"])

        for batch in batches:
            if not batch.num_rows:
                continue
            if start is None:
                start = batch.column(0)[0].as_py()
                inside, depth = states[start]
            after, depths = follow(batch.column(1), inside, depth)
            inside, depth = bool(after[-1]), int(depths[-1])
            pieces, at, texts = batch.column(1).to_pylist(), 0, []
            for end in (np.flatnonzero(~after & (depths == 1)) + 1).tolist():
                texts.append(b"}".join([*held, *pieces[at:end], b""]))
                held, at = [], end
            held.extend(pieces[at:])
            yield rows(texts, [number + i == 0 for i in range(len(texts))])
            number += len(texts)
        if start is not None:
            yield rows([b"}".join([*held, b""])], [True])
    return cut


def _pieces(spark: SparkSession, path: str, compressed: bool) -> DataFrame:
    """The text between closing braces, in order, with the place where its part of the file begins."""
    if compressed:
        split = spark.read.text(path, wholetext=True).select(F.explode(F.split("value", r"\}")).alias("piece"))
        return split.select(F.lit(0).cast("bigint").alias("start"), F.col("piece").cast("binary"))
    text = spark.read.text(path, lineSep="}")
    return text.select(F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("piece"))


def _after(text: Column, mark: str) -> Column:
    """What follows a mark at the start of a text; empty if another one is there."""
    return F.regexp_extract(text, rf"(?s)^[ \t\r\n]*+\{mark}(.*)$", 1)


def array_elements(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame] | None:
    """The elements of a file that holds one JSON array of objects; None if it doesn't.

    Two tables of ``position`` (from 0) and ``body``: elements within one part of the file, and the few at the parts'
    edges.  Elements are not checked: a body that isn't one JSON object stands for a fault in the array at that place.
    A compressed file can't be split and is read by one task.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(path)
    compressed = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(place) is not None
    pieces = _pieces(spark, path, compressed)
    parts = sorted(pieces.mapInArrow(_summaries, "start long, size long, inside array<boolean>, depth array<long>").collect())
    # The last piece has no brace after it, unless the file ends with one, as no array does.
    if not parts or not compressed and sum(part.size for part in parts) != place.getFileSystem(conf).getFileStatus(place).getLen() + 1:
        return None
    states, inside, depth = {}, False, 0
    for part in parts:
        states[part.start] = (inside, depth)
        inside, depth = part.inside[inside], depth + part.depth[inside]
    texts = (pieces.mapInArrow(_cut(states), "start long, number long, edge boolean, text binary")
             .withColumn("text", F.col("text").cast("string")))
    edges = texts.where("edge").checkpoint(eager=True)
    counts = sorted(edges.groupBy("start").agg(F.max("number").alias("n")).collect())
    offsets, total = [], 0
    for count in counts:
        offsets.append((count.start, total))
        total += count.n
    firsts = F.broadcast(spark.createDataFrame(offsets, "start long, first long"))
    position = (F.col("first") + F.col("number")).alias("position")
    # A part's last text and the next one's first are the same element.
    joined = (edges.join(firsts, "start").select(position, "start", "number", "text").groupBy("position")
              .agg(F.array_sort(F.collect_list(F.struct("start", "number", "text"))).alias("texts"))
              .select("position", F.array_join(F.col("texts.text"), "").alias("text")))
    end = joined.where(F.col("position") == total).first().text
    if end[:-1].strip(" \t\r\n") != "]" and not (total == 0 and "".join(end[:-1].split()) == "[]"):
        return None
    inner = texts.where("NOT edge").join(firsts, "start").select(position, _after(F.col("text"), ",").alias("body"))
    first = F.when(F.col("position") == 0, _after(F.col("text"), "[")).otherwise(_after(F.col("text"), ","))
    return inner, joined.where(F.col("position") < total).select("position", first.alias("body"))
