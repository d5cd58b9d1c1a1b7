"""Connected components of a link table, by repeated re-linking to the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _relink(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links each node's neighbours to its smallest neighbour: the larger ones over both directions,
    or all smaller ones and the node itself.  Minima combine before the shuffle, and the join back
    can be split on a node with very many neighbours."""
    if larger_only:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = (links.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", F.col("low").alias("b"))))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (two long columns ``a`` and ``b``) but the roots.

    The root is the component's smallest node.  Each pass is stored in the shared checkpoint folder,
    so a lost executor repeats one pass at most.  The number of passes grows with the logarithm of
    the longest chain.  Links with a null end or from a node to itself are ignored.
    """
    current = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .where("a <> b").distinct().checkpoint())
    seen = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if found == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = found
        current = _relink(_relink(current, True), False).checkpoint()
