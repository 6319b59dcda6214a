"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``: the smallest node it can reach.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it sees. Both steps
    keep components whole, and the number of links never grows. A node with very
    many links is a partial minimum and a join that Spark can split, never one
    group in one task. Each round is cut off by a reliable checkpoint.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct().checkpoint())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _to_smallest(both, both).where("a > b").distinct()
        small = _to_smallest(large, large).where("a > b").distinct().checkpoint()
        # Stars have settled once a round gives the same links; the sums tell without a join.
        state = small.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        links = small
        if state == before:
            break
        before = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select("root", "root").distinct())


def _to_smallest(seen: DataFrame, links: DataFrame) -> DataFrame:
    """Link what each node is linked to, and the node itself, to the smallest node it sees."""
    smallest = (seen.groupBy("a").agg(F.min("b").alias("least"))
                .select("a", F.least("a", "least").alias("least")))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(smallest.select("a", F.col("least").alias("b")))
