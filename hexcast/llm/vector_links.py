"""Near-duplicate vectors by neighbour-graph descent.

Every distinct vector keeps a short list of its nearest others.  Lists start inside blocks of a few random
projections and improve by local joins: the neighbours of a vector, and those whose neighbour it is, are
compared with each other.  Pairs above the threshold become links on the way.  A list in which every
neighbour is that near is saturated: it may lack links, so it is enlarged to its whole component, which is
compared in blocks.  An audit compares a sample of vectors with all others.  While their links are missing,
the lists double, fresh projections are added and the descent goes on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_workspace
from .components import connected_components
from .words import batches_of

NEIGHBOURS = 6
ROUNDS = 3
#: Vectors compared at once; larger groups are split by up to ``SPLITS`` random directions at a time.
BLOCK = 512
SPLITS = 8
#: Random projections for the first lists, and vectors in a projection's block on average.
PROJECTIONS = 4
BLOCK_VECTORS = 128
#: Vectors audited at first, and at most; the sample grows until ``LINKED`` of them have links.
AUDITED = 256
MOST_AUDITED = 4096
LINKED = 128
#: Mean share of an audited vector's links that the search must find.
RECALL = 0.98
_UNIT = pa.schema([("vec_id", pa.int64()), ("node", pa.int64()), ("unit", pa.binary())])
_PAIR = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("cosine", pa.float64())])
_CODE = pa.schema([("group", pa.int64()), ("node", pa.int64())])
_PLACE = pa.schema([("group", pa.int64()), ("node", pa.int64()), ("size", pa.int64()), ("places", pa.list_(pa.float64()))])
_DEGREE = pa.schema([("node", pa.int64()), ("links", pa.int64())])
_PAIRS = "a long, b long, cosine double"


def _matrix(units: list[bytes], kind=np.float64) -> np.ndarray:
    """Unit vectors as rows; shorter ones are filled up with zeros."""
    rows = [np.frombuffer(unit, np.float64) for unit in units]
    table = np.zeros((len(rows), max(map(len, rows))), kind)
    for row, values in zip(table, rows, strict=True):
        row[:len(values)] = values
    return table


def _normalise(batches):
    """Vectors of length one; null where a vector is null, zero or holds anything but finite numbers."""
    for batch in batches:
        units = []
        for values in batch.column("embedding").to_pylist():
            vector = np.array(values if values and None not in values else [0.0], np.float64)
            largest = np.abs(vector).max()
            usable = np.isfinite(largest) and largest > 0
            vector = vector / largest if usable else vector
            units.append((vector / np.sqrt(vector @ vector)).tobytes() if usable else None)
        yield from batches_of(_UNIT, [{"vec_id": batch.column("vec_id"), "node": batch.column("node"), "unit": units}])


def _project(bits: int, seed: int):
    """Deals each vector to one block of each projection by the signs of random directions."""
    def project(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            units = batch.column("unit").to_pylist()
            table = _matrix(units)
            # Drawn by dimension, so that shorter vectors meet the same directions.
            directions = np.random.default_rng(seed).standard_normal((table.shape[1], PROJECTIONS, max(1, bits)))
            for number in range(PROJECTIONS):
                code = ((table @ directions[:, number] > 0) << np.arange(max(1, bits))).sum(axis=1) if bits else np.zeros(len(units), int)
                yield from batches_of(_CODE, [{"group": code * PROJECTIONS + number, "node": batch.column("node")}])
    return project


def _place(seed: int):
    """Each vector's places along the random directions of its group's projection."""
    def place(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            table = _matrix(batch.column("unit").to_pylist())
            directions = np.random.default_rng([seed, 1]).standard_normal((table.shape[1], PROJECTIONS * SPLITS))
            places = (table @ directions).reshape(len(table), PROJECTIONS, SPLITS)
            chosen = np.array(batch.column("group").to_pylist()) % PROJECTIONS
            yield from batches_of(_PLACE, [{"group": batch.column("group"), "node": batch.column("node"), "size": batch.column("size"),
                                            "places": list(places[np.arange(len(table)), chosen])}])
    return place


def _fitting(groups: DataFrame, vectors: DataFrame, seed: int) -> DataFrame:
    """``groups`` (group, node) with each group above ``BLOCK`` vectors split around its own mean until all parts fit."""
    fitting = None
    while True:
        groups = groups.checkpoint()
        large = groups.groupBy("group").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK).checkpoint()
        small = groups.join(large, "group", "left_anti")
        if large.isEmpty():
            return groups if fitting is None else fitting.union(groups)
        fitting = small if fitting is None else fitting.union(small)
        seed += 1 << 20
        placed = (groups.join(large, "group").join(vectors.select("node", "unit"), "node").select("group", "node", "size", "unit")
                  .mapInArrow(_place(seed), "group long, node long, size long, places array<double>").checkpoint())
        each = [F.col("places")[i] for i in range(SPLITS)]
        middles = placed.groupBy("group").agg(F.array(*map(F.avg, each)).alias("middles"),
                                              F.array(*(F.max(place) - F.min(place) for place in each)).alias("widths"))
        bits = F.ceil(F.log2(F.col("size") / BLOCK_VECTORS))
        # Vectors that are equal but for rounding can't be told apart by place; their hashes deal them.
        above = [F.when(F.col("widths")[i] > 1e-9, place > F.col("middles")[i])
                 .otherwise(F.pmod(F.xxhash64("node", "group", F.lit(i)), F.lit(2)) == 1) for i, place in enumerate(each)]
        part = F.xxhash64("group", *(F.when(bits > i, side) for i, side in enumerate(above)))
        # A part keeps its group's projection, so that different projections split alike groups differently.
        groups = (placed.join(middles, "group")
                  .select((part - F.pmod(part, F.lit(PROJECTIONS)) + F.pmod("group", F.lit(PROJECTIONS))).alias("group"), "node"))


def _groups(batches, names: tuple[str, ...]):
    """Yields the columns of each run of equal first values."""
    held: list[list] = [[] for _ in names]
    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in names), strict=True):
            if held[0] and row[0] != held[0][0]:
                yield held
                held = [[] for _ in names]
            for column, value in zip(held, row, strict=True):
                column.append(value)
    if held[0]:
        yield held


def _compare(size: int, threshold: float):
    """For each group member: nearer neighbours than its list holds, and one link above the threshold."""
    def compare(batches):
        out: list[tuple] = []
        for _, nodes, floors, units in _groups(batches, ("group", "node", "floor", "unit")):
            nodes, first = np.unique(np.array(nodes), return_index=True)
            if len(nodes) < 2:
                continue
            table = _matrix([units[i] for i in first], np.float32)
            cosine = table @ table.T
            np.fill_diagonal(cosine, -2)
            keep = min(size, len(nodes) - 1)
            near = np.argpartition(-cosine, keep - 1, axis=1)[:, :keep]
            links = cosine >= threshold - 1e-5
            rows = np.flatnonzero(links.any(axis=1))
            a = np.r_[np.repeat(np.arange(len(nodes)), keep), rows]
            b = np.r_[near.ravel(), links[rows].argmax(axis=1)]
            better = np.r_[cosine[a[:near.size], b[:near.size]] > np.array(floors)[first][a[:near.size]], np.ones(len(rows), bool)]
            out.append((nodes[a[better]], nodes[b[better]], cosine[a[better], b[better]].astype(float)))
            if len(out) == 500:
                yield from batches_of(_PAIR, [dict(zip(_PAIR.names, map(np.concatenate, zip(*out, strict=True)), strict=True))])
                out = []
        if out:
            yield from batches_of(_PAIR, [dict(zip(_PAIR.names, map(np.concatenate, zip(*out, strict=True)), strict=True))])
    return compare


def _count_links(threshold: float):
    """Exact links of each member of a block pair, weighted by the copies of the other vector."""
    def count(batches):
        for _, nodes, blocks, lows, highs, copies, units in _groups(
                batches, ("group", "node", "block", "i", "j", "copies", "unit")):
            table, copies, blocks = _matrix(units), np.array(copies), np.array(blocks)
            near = table @ table.T >= threshold
            np.fill_diagonal(near, False)
            if lows[0] != highs[0]:
                near &= blocks[:, None] != blocks
            yield from batches_of(_DEGREE, [{"node": nodes, "links": near @ copies}])
    return count


def _audit(vectors: DataFrame, count: int, threshold: float) -> tuple[DataFrame, bool]:
    """All links of a sample of vectors, and whether enough of them have links to judge a search by."""
    size = AUDITED
    while True:
        links = _all_links(vectors, size, threshold).checkpoint()
        enough = size >= count or links.select("a").distinct().count() >= LINKED
        if enough or size >= MOST_AUDITED:
            return links, enough
        size *= 4


def _all_links(vectors: DataFrame, size: int, threshold: float) -> DataFrame:
    """All links of ``size`` vectors, chosen by hash, from comparing them with every vector."""
    chosen = vectors.orderBy(F.xxhash64(F.lit(5), "node"), "node").limit(size).select("node", "unit").collect()
    if not chosen:
        return vectors.sparkSession.createDataFrame([], _PAIRS)
    nodes = np.array([row.node for row in chosen])
    table = _matrix([bytes(row.unit) for row in chosen])

    def compare(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            others, units = np.array(batch.column("node").to_pylist()), _matrix(batch.column("unit").to_pylist())
            width = min(units.shape[1], table.shape[1])
            cosine = table[:, :width] @ units[:, :width].T
            a, b = np.nonzero((cosine >= threshold) & (nodes[:, None] != others))
            yield from batches_of(_PAIR, [{"a": nodes[a], "b": others[b], "cosine": cosine[a, b]}])

    return vectors.select("node", "unit").mapInArrow(compare, _PAIRS)


def _by_group(rows: DataFrame, *key: str) -> DataFrame:
    return rows.repartition(*map(F.col, key)).sortWithinPartitions(*key)


def link_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """One row per vector: vec_id, n_links (others with a cosine of ``threshold`` or more),
    component_id (the smallest vec_id that links reach) and kept (whether that is its own).

    ``embeddings`` has vec_id and embedding.  Cosines are compared in double precision.  Vectors that are
    null, zero or hold null or non-finite numbers link with nothing; shorter vectors are filled up with
    zeros; equal vectors link with each other.
    """
    spark = embeddings.sparkSession
    folder = new_workspace(spark, "vector-links")
    (embeddings.select("vec_id", F.xxhash64("embedding").alias("node"), "embedding")
     .mapInArrow(_normalise, "vec_id long, node long, unit binary").write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    (rows.where("unit IS NOT NULL").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.first("unit").alias("unit"))
     .write.parquet(f"{folder}/vectors"))
    vectors = spark.read.parquet(f"{folder}/vectors")
    count = vectors.count()

    size, step = NEIGHBOURS, 0
    bits = max(0, int(np.log2(max(1, count) / BLOCK_VECTORS)))
    nearest = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    audited, enough = _audit(vectors, count, threshold)
    before = None
    while True:
        blocks = _fitting(vectors.select("node", "unit").mapInArrow(_project(bits, step), "group long, node long"), vectors, step)
        members = blocks.join(vectors, "node").select("group", "node", F.lit(-1.0).alias("floor"), "unit")
        _by_group(members, "group").mapInArrow(_compare(size, threshold), _PAIRS).write.parquet(f"{folder}/pairs/step={step}")
        for _ in range(ROUNDS):
            pairs = spark.read.parquet(f"{folder}/pairs").groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
            lists = (pairs.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= size)).checkpoint()
            floors = lists.where(F.col("place") == size).select(F.col("a").alias("node"), F.col("cosine").alias("floor"))
            joined = (lists.select(F.col("a").alias("group"), F.col("b").alias("node"))
                      .union(lists.select(F.col("b").alias("group"), F.col("a").alias("node")))
                      .union(lists.select(F.col("a").alias("group"), F.col("a").alias("node"))).distinct())
            known = vectors.select("node", "unit").join(floors, "node", "left").withColumn("floor", F.coalesce("floor", F.lit(-1.0)))
            step += 1
            (_by_group(_fitting(joined, vectors, step).join(known, "node").select("group", "node", "floor", "unit"), "group")
             .mapInArrow(_compare(size, threshold), _PAIRS).write.parquet(f"{folder}/pairs/step={step}"))
        near = spark.read.parquet(f"{folder}/pairs").where(F.col("cosine") >= threshold - 1e-5).select("a", "b").distinct()
        exact = _exact(near, vectors, threshold).checkpoint()
        alone = connected_components(exact)
        a, b = (alone.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root")) for name in "ab")
        found = F.coalesce("a_root", "a") == F.coalesce("b_root", "b")
        recall = (audited.join(a, "a", "left").join(b, "b", "left").groupBy("a").agg(F.avg(found.cast("double")).alias("share"))
                  .agg(F.avg("share")).first()[0])
        # Where links are too rare for the audit, fresh projections must also bring hardly any new ones.
        linked = 0 if enough else alone.count()
        settled = enough or before is not None and RECALL * linked <= before
        if settled and (recall is None or recall >= RECALL):
            break
        before = linked
        size, step = 2 * size, step + 1

    roots = connected_components(exact.union(audited.select("a", "b")))
    members = roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (members.join(sizes, "root").withColumn("block", F.expr("pmod(xxhash64(node), blocks)").cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
              .withColumn("group", F.xxhash64("root", "i", "j")))
    links = (_by_group(placed.join(vectors, "node").select("group", "node", "block", "i", "j", "copies", "unit"), "group")
             .mapInArrow(_count_links(threshold), "node long, links long").groupBy("node").agg(F.sum("links").alias("links")))
    firsts = members.join(vectors, "node").groupBy("root").agg(F.min("vec_id").alias("first"))
    labels = (vectors.select("node", "copies", "vec_id").join(members.join(firsts, "root"), "node", "left").join(links, "node", "left")
              .select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("first", "vec_id").alias("first")))
    return (rows.select("vec_id", "node").join(labels, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("first", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _exact(near: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose cosine reaches the threshold in double precision."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def check(batches):
        for batch in batches:
            if batch.num_rows:
                cosine = np.einsum("ij,ij->i", *_pair_tables(batch))
                keep = cosine >= threshold
                yield from batches_of(schema, [{name: np.array(batch.column(name).to_pylist())[keep] for name in "ab"}])

    sides = (vectors.select(F.col("node").alias(name), F.col("unit").alias(f"unit_{name}")) for name in "ab")
    for name, side in zip("ab", sides, strict=True):
        near = near.join(side, name)
    return near.mapInArrow(check, "a long, b long")


def _pair_tables(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    both = _matrix(batch.column("unit_a").to_pylist() + batch.column("unit_b").to_pylist())
    return both[:batch.num_rows], both[batch.num_rows:]
