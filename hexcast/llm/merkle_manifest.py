"""A Merkle manifest of a corpus: one digest for all documents, and for each document a proof that it belongs to them.

The tree is computed by time-forward processing.  Nodes are labelled level by level, so a parent's label follows those
of its children.  Digests are messages to parents, delivered by a priority queue in label order: Spark's sorting
shuffle holds the queue between blocks of ``BLOCK`` nodes, a heap holds it inside a block.  A sweep in reversed order
then hands each node the siblings on its way to the root, down to the documents.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_workspace
from .words import batches_of

#: Children of a node, and levels that one task works through for one block.
FAN, HEIGHT = 8, 3
BLOCK = FAN ** HEIGHT
#: The columns of a document that its leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_LEAF = pa.schema([("tree", pa.string()), ("doc_id", pa.int64()), ("node", pa.string()), ("found", pa.string())])
_NODE = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("node", pa.string())])
_PATH = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("path", pa.list_(pa.string())),
                   ("subroot", pa.string()), ("root", pa.string())])
_PROOF = pa.schema([("doc_id", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()), ("root", pa.string()),
                    ("proof_sha256", pa.string()), ("folded_root", pa.string()), ("verified", pa.bool_())])
_NODE_SQL = "tree string, place long, node string"
_PATH_SQL = "tree string, place long, path array<string>, subroot string, root string"
_PROOF_SQL = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
              "verified boolean")


def joined_digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaves(batches):
    """Digests of the documents, and of those with another text where one was found."""
    for batch in batches:
        columns = [batch.column(name).cast(pa.large_binary()).to_pylist() for name in (*FIELDS, "found")]
        nodes, found = [], []
        for *head, text, other in zip(*columns, strict=True):
            start = hashlib.sha256(b"".join(b"-" if value is None else b"%d:%b" % (len(value), value) for value in head))
            for value, out in ((text, nodes), (other, found)):
                whole = start.copy()
                whole.update(b"-" if value is None else b"%d:" % len(value))
                whole.update(value or b"")
                out.append(whole.hexdigest())
        yield from batches_of(_LEAF, [{
            "tree": batch.column("tree"), "doc_id": batch.column("id"), "node": nodes,
            "found": [None if value is None else node for value, node in zip(columns[-1], found)]}])


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, which counts the rows of each ``tree`` from 0 along ``order``."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fixed = rows.repartitionByRange(ranges, "tree", *order).sortWithinPartitions("tree", *order).checkpoint()
    sizes = fixed.groupBy(F.spark_partition_id().alias("part"), "tree").agg(F.count("*").alias("n"))
    # One row for each partition: only its first tree can have begun in an earlier one.
    ends = (sizes.groupBy("part").agg(F.min(F.struct("tree", "n")).alias("first"), F.max(F.struct("tree", "n")).alias("last"))
            .orderBy("part").collect())
    starts, tree, size = {}, None, 0
    for row in ends:
        starts[row.part] = size if row.first.tree == tree else 0
        size = row.last.n + (starts[row.part] if row.first.tree == row.last.tree else 0)
        tree = row.last.tree

    def place(batches):
        last, at = None, starts.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            places: list[int] = []
            for tree, run in groupby(batch.column("tree").to_pylist()):
                at = at if last in (None, tree) else 0
                n = sum(1 for _ in run)
                places.extend(range(at, at + n))
                last, at = tree, at + n
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], [*batch.schema.names, "place"])

    fields = ", ".join(f"{name} {kind}" for name, kind in fixed.dtypes)
    return fixed.mapInArrow(place, f"{fields}, place long")


def _send_up(nodes: list[str], block: int) -> tuple[dict[tuple[int, int], list[str]], str]:
    """The children's digests of each node above a block, in label order, and the digest of the last one.

    A tree's first block ends where one node is left; where others follow, that takes all levels.
    """
    height = HEIGHT
    while not block and height and FAN ** (height - 1) >= len(nodes):
        height -= 1
    queue = [(1, at // FAN, at, node) for at, node in enumerate(nodes)]
    runs = {}
    while queue[0][0] <= height:
        level, at = label = queue[0][:2]
        run = []
        while queue and queue[0][:2] == label:
            run.append(heapq.heappop(queue)[3])
        runs[label] = run
        heapq.heappush(queue, (level + 1, at // FAN, at, joined_digest(run)))
    return runs, queue[0][3]


def _send_down(runs: dict[tuple[int, int], list[str]], path: list[str], size: int) -> list[list[str]]:
    """For each of a block's nodes the digests left and right of it, level by level, ending with ``path``."""
    paths = {label: path for label in [*runs][-1:]} or {(0, 0): path}
    for (level, at), run in reversed(runs.items()):
        above = paths.pop((level, at))
        for child in range(len(run)):
            paths[level - 1, at * FAN + child] = ["".join(run[:child]), "".join(run[child + 1:]), *above]
    return [paths[0, at] for at in range(size)]


def _rise(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    block = nodes["block"][0].as_py()
    return pa.table([[nodes["tree"][0].as_py()], [block], [_send_up(nodes["node"].to_pylist(), block)[1]]], schema=_NODE)


def _block_paths(nodes: pa.Table, above: pa.Table) -> tuple[pa.Table, list[list[str]], str, str]:
    nodes, (head,) = nodes.sort_by("place"), above.to_pylist()
    runs, _ = _send_up(nodes["node"].to_pylist(), head["place"])
    return nodes, _send_down(runs, head["path"], len(nodes)), head["subroot"], head["root"]


def _fall(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes, paths, subroot, root = _block_paths(nodes, above)
    return pa.table([nodes["tree"], nodes["place"], paths, [subroot] * len(nodes), [root] * len(nodes)], schema=_PATH)


def _check(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The documents' proofs, and the roots that follow from them and the texts found."""
    nodes, paths, subroot, root = _block_paths(nodes, above)
    folded = []
    for node, found, path in zip(nodes["node"].to_pylist(), nodes["found"].to_pylist(), paths):
        node = found or node
        for left, right in zip(path[::2], path[1::2]):
            node = joined_digest([left, node, right])
        folded.append(node)
    return pa.table([nodes["doc_id"], nodes["node"], [subroot] * len(nodes), [root] * len(nodes), list(map(joined_digest, paths)),
                     folded, [node == root for node in folded]], schema=_PROOF)


def _swept(nodes: DataFrame, folder: str, above: Callable[[DataFrame, str], DataFrame], deliver, schema: str) -> DataFrame:
    """Sends digests up through all blocks, and back down what ``above`` tells of the trees' roots."""
    nodes = nodes.withColumn("block", F.expr(f"place DIV {BLOCK}"))
    nodes.select("tree", "place", "block", "node").groupBy("tree", "block").applyInArrow(_rise, _NODE_SQL).write.parquet(folder)
    blocks = nodes.sparkSession.read.parquet(folder)
    if blocks.where("place > 0").isEmpty():
        heads = above(blocks, f"{folder}-above")
    else:
        heads = _swept(blocks, f"{folder}-up", above, _fall, _PATH_SQL)
    return nodes.groupBy("tree", "block").cogroup(heads.groupBy("tree", "place")).applyInArrow(deliver, schema)


def _crown(roots: DataFrame, folder: str) -> DataFrame:
    """Joins the languages' roots to one tree; gives each its path there and the root of all."""
    named = _placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), "name")
    named.write.parquet(f"{folder}-named")
    named = roots.sparkSession.read.parquet(f"{folder}-named")
    top = _swept(named, folder, lambda root, _: root.select(
        "tree", "place", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"), F.col("node").alias("root")),
        _fall, _PATH_SQL)
    return (named.join(top.select("place", "path", "root"), "place")
            .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("node").alias("subroot"), "root"))


def prove_documents(docs: DataFrame, found: Column | None = None) -> DataFrame:
    """One row per document: its leaf, its language's subroot, the root, a digest of its proof and a check.

    A leaf covers ``FIELDS``.  Under each language, leaves ascend by doc_id (null first, equal ids by digest), and every
    ``FAN`` nodes make one above them until one is left; the languages' roots, null first, go on likewise.
    ``found`` gives the texts met when the corpus is checked, null where they are as before: ``folded_root`` follows from
    the found text and the proof, ``verified`` tells whether it is the root.  Without documents there are no rows.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "merkle")
    # Null comes before all languages and differs from the empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    (docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("id"), *[F.col(name).cast("string") for name in FIELDS],
                 (F.lit(None) if found is None else found).cast("string").alias("found"))
     .mapInArrow(_leaves, "tree string, doc_id long, node string, found string").write.parquet(f"{folder}/leaves"))
    _placed(spark.read.parquet(f"{folder}/leaves"), "doc_id", "node").write.parquet(f"{folder}/placed")
    return _swept(spark.read.parquet(f"{folder}/placed"), f"{folder}/blocks", _crown, _check, _PROOF_SQL)
