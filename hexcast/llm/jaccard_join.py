"""Groups of near copies by exact Jaccard similarity of hashed word shingles.

Equal sets collapse to one set first.  Sets meet when they share one of their rarest shingles: two
sets above the threshold always do, whatever the order of rarity.  Each meeting is then searched with
a count-vector tree: shingles are hashed into groups, a set is the point of its group counts, leaves
of the tree keep the largest count of each group, and the sum of coordinate minima bounds the overlap
from above.  Texts are fetched only for sets with a partner within the bound, and verified on the sets.

The tree alone would compare all sets with all, as boxes over hashed counts overlap; the rare shingles
decide which trees there are.  Pairs stay inside their task: a search returns a forest of links, so its
output grows with the sets and not with their pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_workspace
from .components import connected_components
from .sieve import may_pass, sieve
from .words import batches_of, mix, shingles, text_rows

#: Cells of the table of shingle frequencies, whatever the corpus holds; it is broadcast (512 KB).
CELLS = 1 << 16
#: Groups of shingles: enough to tell sets of many thousands apart.
GROUPS = 512
#: Sets of one meeting are searched in blocks of about this many.
BLOCK_SETS = 1024
_LEAF = 32
_CELL = pa.schema([("cell", pa.int32()), ("uses", pa.int64())])
_SET = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("n_shingles", pa.int64()),
                  ("node", pa.int64()), ("keys", pa.list_(pa.int64())), ("point", pa.binary())])
_PLACE = pa.schema([("hub", pa.int64()), ("i", pa.int32()), ("j", pa.int32()), ("block", pa.int32()), ("node", pa.int64())])
_KEY = pa.schema([("node", pa.int64()), ("key", pa.int64())])
_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _cells(values: np.ndarray) -> np.ndarray:
    return (mix(values) >> np.uint64(48)).astype(np.int64)


def _node(values: np.ndarray) -> int:
    """An identity for a whole set."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(values)) + np.uint64(len(values))], np.uint64)
                   + values.sum(dtype=np.uint64)).view(np.int64)[0])


def _point(values: np.ndarray) -> np.ndarray:
    """How many shingles of a set fall into each group."""
    return np.bincount((values >> np.uint64(55)).astype(np.int64), minlength=GROUPS).astype(np.int32)


def _stored(point: np.ndarray) -> bytes:
    """One byte a group where the counts allow it, else four; the length tells which."""
    return point.astype("u1" if point.max() < 256 else "<i4").tobytes()


def _loaded(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, "u1" if len(stored) == GROUPS else "<i4").astype(np.int32)


def _needed(a: np.ndarray | int, b: int, percent: int):
    """The least overlap with which sets of these sizes reach the threshold."""
    return -(-percent * (a + b) // (100 + percent))


def shingle_frequencies(docs: DataFrame, length: int) -> np.ndarray:
    """How many sets use the shingles of each cell, over all texts."""
    def count(batches):
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in text_rows(batch):
                cells += np.bincount(_cells(shingles(text.lower().split(), length)), minlength=CELLS)
        used = np.flatnonzero(cells)
        yield from batches_of(_CELL, [{"cell": used, "uses": cells[used]}])

    rows = docs.select("text").mapInArrow(count, "cell int, uses long").groupBy("cell").agg(F.sum("uses")).collect()
    uses = np.zeros(CELLS, np.int64)
    for cell, total in rows:
        uses[cell] = total
    return uses


def _describe(uses, length: int, percent: int):
    """Each text's set size, identity and rarest shingles: those that a similar set can't all lack."""
    def describe(batches):
        frequency = uses.value
        for batch in batches:
            out: dict[str, list] = {"n_shingles": [], "node": [], "keys": [], "point": []}
            for text in text_rows(batch):
                values = shingles(text.lower().split(), length)
                n = len(values)
                spare = n - -(-percent * n // 100) + 1 if n else 0
                rank = np.lexsort((values, frequency[_cells(values)]))[:spare]
                out["n_shingles"].append(n)
                out["node"].append(_node(values) if n else None)
                out["keys"].append(values[rank].view(np.int64))
                out["point"].append(_stored(_point(values)))
            yield from batches_of(_SET, [{"doc_id": batch.column("doc_id"), "row": batch.column("row"), **out}])
    return describe


class _Forest:
    def __init__(self, size: int):
        self.parent = np.arange(size)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def roots(self) -> np.ndarray:
        found = self.parent
        while (found[found] != found).any():
            found = found[found]
        self.parent = found.copy()
        return found


class CountTree:
    """Points of group counts in ascending order of their sum, in leaves with their upper corners."""

    def __init__(self, points: np.ndarray):
        self.points, self.sizes = points, points.sum(axis=1)
        self.starts = np.arange(0, len(points), _LEAF)
        self.corners = np.maximum.reduceat(self.points, self.starts)
        self.largest = np.maximum.reduceat(self.sizes, self.starts)

    def above(self, i: int, percent: int) -> np.ndarray:
        """Points before ``i`` whose summed minima with it reach the overlap that they need."""
        point, size = self.points[i], self.sizes[i]
        leaves = self.starts[:i // _LEAF + 1]
        k = len(leaves)
        least = np.ceil(percent * size / 100)
        open_leaves = np.flatnonzero((self.largest[:k] >= least)
                                     & (np.minimum(self.corners[:k], point).sum(axis=1) >= least))
        near = (leaves[open_leaves][:, None] + np.arange(_LEAF)).ravel()
        near = near[near < i]
        bound = np.minimum(self.points[near], point).sum(axis=1)
        return near[bound >= _needed(self.sizes[near], size, percent)]


def search(nodes: np.ndarray, sets: list[np.ndarray], sides: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """A forest of links that joins the same nodes as all links would.

    ``sides``, where given, restricts the pairs to those of different sides.
    """
    order = np.argsort([len(values) for values in sets], kind="stable")
    nodes, sets = nodes[order], [sets[i] for i in order]
    sides = None if sides is None else sides[order]
    tree, forest, links = CountTree(np.stack(list(map(_point, sets)))), _Forest(len(sets)), []
    for i in range(1, len(sets)):
        near = tree.above(i, percent)
        if sides is not None:
            near = near[sides[near] != sides[i]]
        if not len(near):
            continue
        roots = forest.roots()[near]
        own = set()
        for j, root in zip(near.tolist(), roots.tolist(), strict=True):
            if root in own:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                own.add(root)
                forest.parent[forest.root(j)] = forest.root(i)
                links.append((int(nodes[i]), int(nodes[j])))
    return links


def _meetings(batches, value: str):
    """Yields (hub, i, j), blocks, nodes and a column's values for each run of equal places; rows are sorted by them."""
    current, held = None, ([], [], [])
    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("hub", "i", "j", "block", "node"))
        values = text_rows(batch) if value == "text" else batch.column(value).to_pylist()
        for hub, i, j, *row in zip(*columns, values, strict=True):
            if current != (hub, i, j):
                if len(held[0]) > 1:
                    yield current, *held
                current, held = (hub, i, j), ([], [], [])
            for column, item in zip(held, row, strict=True):
                column.append(item)
    if len(held[0]) > 1:
        yield current, *held


def _bound(percent: int):
    """Keeps the members of a meeting that have a partner within the bound."""
    def bound(batches):
        for (hub, i, j), blocks, nodes, points in _meetings(batches, "point"):
            table = np.stack(list(map(_loaded, points)))
            order = np.argsort(table.sum(axis=1), kind="stable")
            tree, blocks, nodes = CountTree(table[order]), np.array(blocks)[order], np.array(nodes)[order]
            met = np.zeros(len(nodes), bool)
            for at in range(1, len(nodes)):
                near = tree.above(at, percent)
                if i != j:
                    near = near[blocks[near] != blocks[at]]
                met[near] = True
                met[at] |= len(near) > 0
            n = int(met.sum())
            if n:
                yield from batches_of(_PLACE, [{"hub": [hub] * n, "i": [i] * n, "j": [j] * n, "block": blocks[met], "node": nodes[met]}])
    return bound


def _verify(length: int, percent: int):
    def verify(batches):
        for (_, i, j), blocks, nodes, texts in _meetings(batches, "text"):
            sets = [shingles(text.lower().split(), length) for text in texts]
            found = search(np.array(nodes), sets, np.array(blocks) if i != j else None, percent)
            yield from batches_of(_LINK, [{"a": [a for a, _ in found], "b": [b for _, b in found]}])
    return verify


def _shared_keys(known):
    """The keys of each set that may be shared, one row each."""
    def shared(batches):
        for batch in batches:
            lists = batch.column("keys")
            keys = lists.flatten().to_numpy(zero_copy_only=False)
            nodes = np.repeat(batch.column("node").to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False))
            keep = may_pass(known.value, keys)
            yield from batches_of(_KEY, [{"node": nodes[keep], "key": keys[keep]}])
    return shared


def _known_rows(known):
    def rows(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_pass(known.value, batch.column("row").to_numpy(zero_copy_only=False))))
    return rows


def near_copies(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, row and kept.

    A text's set holds its distinct ``length``-word shingles, A-Z in lower case; a shorter text is one
    shingle.  Sets link when their Jaccard similarity is at least ``percent`` hundredths, compared in
    integers.  component_id is the smallest doc_id that links reach.  ``row`` is the 64-bit key of the
    id and the text, and ``kept`` is true for one key of each component.  Texts without words link with
    nothing; null ids come last when the smallest is chosen.  No link between different sets is lost.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    uses = spark.sparkContext.broadcast(shingle_frequencies(docs, length))
    path = new_workspace(spark, "shingle-sets")
    keyed.mapInArrow(_describe(uses, length, percent),
                     "doc_id long, row long, n_shingles long, node long, keys array<long>, point binary").write.parquet(path)
    rows = spark.read.parquet(path)

    texts = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("row").alias("row"), F.first("point").alias("point"))
    sets = rows.where("node IS NOT NULL")
    meetings = (sets.select("node", F.explode("keys").alias("key"))
                .groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last").drop("last"))
    met = new_workspace(spark, "shared-shingles")
    meetings.write.parquet(met)
    meetings = spark.read.parquet(met)
    keys = sets.select("node", "keys").mapInArrow(_shared_keys(sieve(meetings, "key", 26)), "node long, key long")
    members = keys.join(meetings, "key").select("hub", "node").distinct()
    stored = new_workspace(spark, "shingle-meetings")
    members.write.parquet(stored)
    members = spark.read.parquet(stored)

    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    placed = (members.join(blocks, "hub").withColumn("block", F.expr("pmod(xxhash64(node), blocks)").cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("hub", "node", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    place = ("hub", "i", "j")
    near = (placed.join(texts.select("node", "point"), "node").repartition(*map(F.col, place)).sortWithinPartitions(*place)
            .mapInArrow(_bound(percent), "hub long, i int, j int, block int, node long"))
    survivors = new_workspace(spark, "shingle-survivors")
    near.join(texts.select("node", "row"), "node").write.parquet(survivors)
    near = spark.read.parquet(survivors)
    # Only texts of sets that still have a partner travel.
    searched = (keyed.select("row", "text").mapInArrow(_known_rows(sieve(near, "row", 24)), "row long, text string")
                .join(near, "row")
                .repartition(*map(F.col, place)).sortWithinPartitions(*place))
    links = searched.mapInArrow(_verify(length, percent), "a long, b long")
    roots = connected_components(links)

    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    firsts = rows.where("node IS NOT NULL").groupBy("node").agg(F.min(order).alias("first"))
    rooted = firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    best = rooted.groupBy("root").agg(F.min("first").alias("best"))
    labels = rooted.join(best, "root").select("node", "best")
    return (rows.join(labels, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("best.doc_id", "doc_id").alias("component_id"), "row",
                    F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept")))
