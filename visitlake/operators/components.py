"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.sources.state import checkpoint_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with an edge to another node.

    Alternates two steps until nothing changes. First every node passes its
    smallest neighbour to its larger neighbours, then to its smaller ones. Both
    keep components together, and paths shrink to stars in few rounds, also
    long chains. Edges with a null end or to the node itself are ignored.
    """
    checkpoint_root(edges.sparkSession)
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    links = edges.where(F.col(a) != F.col(b)).select(high, low).distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionAll(links.select("low", "high"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        least = links.groupBy("high").agg(F.min("low").alias("m"))
        links = (links.join(least, "high").where("low != m").select(F.col("low").alias("high"), F.col("m").alias("low"))
                 .unionAll(least.select("high", "m")).distinct().checkpoint())
