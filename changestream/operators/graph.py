"""Connected components of link tables of any size.

Large-star and small-star steps alternate: the first links each node's larger neighbours to its smallest
one, the second does the same for its smaller neighbours. Both keep components intact and shorten paths
quickly, so even a long chain settles in a few rounds, and links never multiply. The link table is
checkpointed every round: plans stay short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("least"))
    return (
        both.where("dst > src")
        .join(least, "src")
        .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` has src > dst throughout, as the large-star step leaves them."""
    least = links.groupBy("src").agg(F.min("dst").alias("least"))
    others = links.join(least, "src").where("dst > least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return others.unionByName(least.withColumnRenamed("least", "dst")).distinct()


def component_links(edges: DataFrame) -> DataFrame:
    """``(src, dst)``: every node that is not the smallest of its component, and that smallest node."""
    hi, lo = F.greatest("src", "dst"), F.least("src", "dst")
    links = cut_lineage(edges.where("src != dst").select(hi.alias("src"), lo.alias("dst")).distinct())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen:
            return links
        seen = state
        links = cut_lineage(_small_star(_large_star(links)))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` with component = the smallest node id reachable; ``nodes`` has one column ``node``."""
    links = component_links(edges)
    return nodes.join(links, nodes["node"] == links["src"], "left").select(
        "node", F.coalesce("dst", "node").alias("component")
    )
