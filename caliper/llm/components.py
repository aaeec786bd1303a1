"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caliper.llm.storage import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Connect each node's partners (and the node) to the smallest of them. pairs: node, other.

    The smallest partner per node is stored before it is joined back, so that adaptive execution
    can split a node that holds many edges.
    """
    least = stored(pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")))
    return pairs.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Edges (a, b) to rows (node, component): the smallest node that can be reached.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest neighbour, then its smaller neighbours. The number of edges never grows, and the
    rounds grow with the logarithm of the longest path. Nodes without an edge to another node do
    not appear; edges with a null end are left out.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_to_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        joined = _to_smallest(stored(large))
        small = (joined.select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .unionByName(joined.select("node", F.col("least").alias("other")))
                 .where("node <> other").distinct())
        after = stored(small)
        if _digest(after) == _digest(edges):
            return after.select("node", F.col("other").alias("component"))
        edges = after


def _digest(edges: DataFrame) -> tuple:
    """Count and hash sum of a set of edges: two rounds with equal digests hold the same edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
