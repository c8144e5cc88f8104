"""Connected components of a link table, by alternating star contractions.

Each round replaces links by links to the smallest neighbour, first for the
larger and then for the smaller neighbours, until every node is linked to the
smallest node it can reach. Chains of any length take a number of rounds that
grows with the logarithm of the nodes. Nothing but two totals reaches the
driver, and each round is cut off by a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishcast.operators.sizing import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in links (a, b); the component is its smallest node.

    Repeated links, links in both directions and links of a node to itself are
    allowed; links with a null end are left out. Nodes without another
    neighbour do not come out.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).head()) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = (
            both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        )
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(smaller.union(least.select("u", "m")).distinct())
    roots = edges.select("v", "v").distinct().toDF("node", "component")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
