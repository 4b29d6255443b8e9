"""Connected components of a large set of links, by alternating star contractions.

Each half step hangs neighbours on the smallest node in sight: first every larger neighbour
of a node, then every node with its smaller neighbours. Paths shrink geometrically, so a few
rounds are enough. No step gathers the neighbours of a node; they meet their minimum in a
join, which adaptive execution splits for nodes with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.workspace import stored


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for all nodes of the links ``a``, ``b``.

    Links to null are dropped, as are links of a node to itself.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, seen = stored(links.distinct()), None
    while (now := _digest(stars)) != seen:
        seen = now
        both = stars.union(stars.select("b", "a")).toDF("node", "near")
        least = stored(both.groupBy("node").agg(F.least(F.min("near"), "node").alias("least")))
        hung = stored(both.filter("near > node").join(least, "node")
                      .select(F.col("near").alias("a"), F.col("least").alias("b")).distinct())
        least = stored(hung.groupBy("a").agg(F.min("b").alias("least")))
        rest = hung.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = stored(rest.union(least).distinct())
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(stars.select("b", "b").distinct()))


def _digest(links: DataFrame) -> tuple:
    """Two equal digests in a row mean that nothing changed."""
    return tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())
