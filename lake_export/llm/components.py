"""Connected components of a table of links, by rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lake_export.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) between ids: node, root, the smallest id that the node is linked to by
    any path. Nodes without links have no row; null ids are left out.

    Each round hangs every node's larger neighbours on its smallest one, then its smaller
    neighbours (alternating stars), which takes about log n rounds. Rounds are cut off from each
    other by checkpoints, so lost executors cost one round at most.
    """
    checkpoint_dir(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = both.join(least, both["a"] == least["n"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        small = large.join(least, large["a"] == least["n"])
        pairs = (small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
                 .where("a <> b").distinct().checkpoint())
        # Links can't be the same in number and sum unless they are the same.
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
