"""Connected components of a graph given as pairs of long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import staged


def _all_stars(links: DataFrame) -> bool:
    """Whether every larger node has one link, to a node that has no link to a smaller one."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        links.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).filter(
        "down > 1 or down = 1 and up = 1").isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach: columns ``node``, ``label``.

    Alternates two steps until nothing changes (Kiveris et al., 2014): every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Chains shrink to stars in a
    number of steps that grows with the logarithm of their length.  Each step is written to shared
    storage, so no lineage builds up and a lost executor costs one step at most.
    """
    hi, lo = F.greatest(a, b), F.least(a, b)
    links = staged(edges.select(hi.alias("u"), lo.alias("v")).filter("u <> v").distinct(), "links")
    while not _all_stars(links):
        both = links.union(links.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = staged(both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .filter("u <> v").distinct(), "links")
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        links = staged(large.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(smallest.select("u", F.col("m").alias("v"))).filter("u <> v").distinct(), "links")
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return stars.union(links.select("v", "v").distinct())
