"""Connected components of a graph given as a table of links.

Each round first hangs every node's larger neighbours on the smallest node
it sees, then joins its smaller neighbours to that one; stars with the
smallest node in the middle are left after a few rounds, whose number grows
with the logarithm of the longest chain. Both steps are an aggregate and a
join, so a node with very many links is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.session import cut_lineage


def _hang(links: DataFrame, keep: F.Column) -> DataFrame:
    """From links (u, v): every kept v linked to the smallest node around u."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return links.join(least, "u").where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``links`` (a, b), whole numbers: one row (node, root) for each node
    that is not the smallest of its component, with that smallest node.
    Repeated links and links of a node to itself do not matter."""
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    down = cut_lineage(down)
    before = None
    while True:
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang(both, F.col("v") > F.col("u")).where("u != v").distinct()
        # Here u > v: every smaller neighbour and u itself go to the smallest.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        down = cut_lineage(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        now = down.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == before:
            return down.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
