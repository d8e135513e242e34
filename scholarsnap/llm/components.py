"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each link with ``m``, the smallest end among ``a`` and its partners."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``), root being
    the smallest node of its component.

    Alternates two steps until no link changes: every node hangs its larger
    partners, then its smaller ones, on the smallest of all. The rounds grow
    with the logarithm of a component's size; each is written to the shared
    folder."""
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state, before = stored(ordered, "links"), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        hung = _smallest_neighbour(larger)
        smaller = hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a != b")
        state = stored(smaller.distinct(), "links")
