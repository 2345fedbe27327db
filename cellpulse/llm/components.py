"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.session import require_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is its component's least node.

    In turn, every node ties its larger neighbours, then itself and its smaller
    ones, to the least node it sees.  Components become stars around their least
    node after a number of rounds that grows with the logarithm of the graph's
    size.  Each round is an aggregate and a join over the links, checkpointed.
    """
    require_checkpoint_dir(links.sparkSession)
    links = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = (
            both.join(least, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("root").alias("b"))
            .distinct()
        ).checkpoint()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        links = (
            larger.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
            .where("a != b")
            .distinct()
        ).checkpoint()
        now = links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
