"""Connected components of a graph given as links, in a number of rounds that grows with the logarithm of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.runtime import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``: the smallest node that it is connected to.

    ``links`` has two columns of one type, in either direction; rows with a null are
    skipped.  Each round hangs the larger neighbours of every node on its smallest
    neighbour, then does the same with the smaller ones, until every component is a
    star around its smallest node.  A node of many links is only ever joined with
    one row, so Spark can split it.
    """
    a, b = links.columns
    pairs = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    edges, state = cut_lineage(pairs.where("u != v").distinct()), None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        joined = hung.join(least, "u")
        edges = cut_lineage(joined.select("u", F.col("m").alias("v")).union(joined.where("v != m").select("v", "m")).distinct())
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return nodes.join(edges, nodes["node"] == edges["u"], "left").select("node", F.coalesce("v", "node").alias("component"))
