"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmart.sources.store import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Each round first links every node's larger neighbours to its smallest one,
    then every node's smaller neighbours to their smallest. The number of links
    never grows, and a group needs about as many rounds as its size has digits.
    Each round is written to the checkpoint folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = checkpointed(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = checkpointed(large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                               F.col("m").alias("b")).where("a <> b").distinct())
        changed = small.exceptAll(links).isEmpty() and links.exceptAll(small).isEmpty()
        links = small
        if changed:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
