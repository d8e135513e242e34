"""Connected components of links that lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarsnap.operators.skew import lookup_join
from scholarsnap.session import written


def _with_least(links: DataFrame) -> DataFrame:
    """Links with ``least``, the smallest of ``node`` and all its partners."""
    links = written(links, "links")
    least = links.groupBy("node").agg(F.least("node", F.min("partner")).alias("least"))
    return lookup_join(links, written(least, "least-partners"), "node", "inner")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that ``links`` (``node``, ``partner``)
    joins to another; ``root`` is the smallest node that can be reached.

    Each round ties larger partners, then smaller ones, to the smallest node in
    sight, until every node is tied to its root alone. Rounds grow with the
    logarithm of a component's size. A node with very many links is spread over
    all tasks."""
    down = links.select(F.greatest("node", "partner").alias("node"), F.least("node", "partner").alias("partner"))
    down = written(down.where("node != partner").distinct(), "links")
    before = None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("node", "partner").cast("decimal(20,0)"))).first()
        if state == before:
            roots = down.select(F.col("partner").alias("node")).distinct()
            return down.withColumnRenamed("partner", "root").unionByName(roots.withColumn("root", F.col("node")))
        before = state
        up = down.select(F.col("partner").alias("node"), F.col("node").alias("partner"))
        larger = _with_least(down.unionByName(up)).where("partner > node")
        smaller = _with_least(larger.select(F.col("partner").alias("node"), F.col("least").alias("partner")).distinct())
        ends = smaller.select(F.explode(F.array("node", "partner")).alias("node"), F.col("least").alias("partner"))
        down = written(ends.where("node != partner").distinct(), "links")
