"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.storage import stored


def _large_stars(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node it can see."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_stars(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component.

    ``links`` has the columns ``a`` and ``b`` of one ordered type.  The result has
    ``node`` and ``root``, one row per node that has a link to another node.
    Links with a null end and links of a node to itself count for nothing.

    Large-star and small-star steps alternate until every component is one star
    around its smallest node.  Each round's links are written to the shared
    folder, and no link ever reaches the driver.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        # Nodes that hang on a larger node, and the links' checksum, tell whether a round changed anything.
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        edges = stored(_small_stars(_large_stars(edges)), "links")
