"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.workspace import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to one node of its component: columns node, root.

    ``links`` holds long columns ``a`` and ``b``.  Each round contracts every
    node into the neighbour (or itself) that comes first in an order drawn anew
    for the round, which removes a constant share of the nodes on average
    however the graph is shaped, so the number of rounds grows with the
    logarithm of the graph.  A node with very many links is only ever an
    aggregate with partial sums or one side of a join that Spark can split.
    """
    edges = cut_lineage(links.where("a <> b").select("a", "b").distinct())
    roots = None
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        first = F.struct(F.xxhash64("b", F.lit(turn)).alias("draw"), F.col("b").alias("node"))
        own = F.struct(F.xxhash64("a", F.lit(turn)).alias("draw"), F.col("a").alias("node"))
        into = cut_lineage(
            both.groupBy("a").agg(F.min(first).alias("best")).select("a", F.least("best", own)["node"].alias("into"))
        )
        if roots is None:
            roots = into.toDF("node", "root")
        else:
            moved = into.toDF("root", "into")
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("into", "root").alias("root"))
        roots = cut_lineage(roots)
        edges = cut_lineage(
            edges.join(into.toDF("a", "a2"), "a")
            .join(into.toDF("b", "b2"), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct()
        )
        turn += 1
    return roots if roots is not None else edges.toDF("node", "root")
