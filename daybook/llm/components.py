"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from daybook.llm.corpus import cut_lineage


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and itself.

    With ``larger_only`` the neighbours larger than the node move, otherwise the node
    itself and its smaller neighbours. Both keep the components as they are.
    """
    if larger_only:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            links.select("b", "a"))
    else:
        around = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    least = around.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    met = around.join(least, "node")
    moved = met.where("other > node" if larger_only else "other != least").select(
        F.col("least").alias("a"), F.col("other").alias("b"))
    if not larger_only:
        moved = moved.union(least.select("least", "node"))
    return moved.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (its smallest reachable node) for every node of the links (a, b).

    Alternates large-star and small-star steps until the links no longer change; every
    node then links straight to the smallest node of its component. The number of steps
    grows with the logarithm of the component sizes. Nodes without links do not occur.
    """
    links = cut_lineage(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .where("a < b").distinct())
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
        links = cut_lineage(_star(_star(links, True), False))
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select("a", "a").distinct())
