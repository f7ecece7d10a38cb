"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.sources.sinks import stored


def _toward_smallest(links: DataFrame, keep_own: bool) -> DataFrame:
    """Replace each link (a, b) by one from b to the smallest neighbour of a.

    ``keep_own`` also links a itself to that neighbour. The smallest neighbours
    are stored first. Both join sides are then plain shuffles, which adaptive
    execution can split when one node has very many links.
    """
    smallest = stored(links.groupBy("a").agg(F.min("b").alias("least")), "smallest")
    if not keep_own:
        smallest = smallest.select("a", F.least("a", "least").alias("least"))
    joined = links.join(smallest, "a")
    if keep_own:
        moved = joined.select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
            F.struct(F.col("a"), F.col("least").alias("b")))).alias("link")).select("link.*")
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node, as (node, component).

    ``links`` has two long columns, a and b, in either direction; links from a
    node to itself and nulls are ignored. The result omits nodes that are the
    smallest of their own component. Alternates between linking larger
    neighbours and smaller neighbours to the smallest one, until every node
    points straight at its component's smallest node; the number of turns
    grows with the logarithm of the longest chain.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        links = stored(_toward_smallest(both, keep_own=False), "links")
        links = stored(_toward_smallest(links, keep_own=True), "links")
