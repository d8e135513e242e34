"""Networks among loaded records: who publishes with whom, which works and
authors are cited, and how far a citation's weight travels.

All jobs take the loaded works (or their searchable view) and count with
grouped aggregates, which combine on the map side: a work cited by a third of
the corpus costs each task one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarsnap.operators.skew import lookup_join
from scholarsnap.session import written

# Share of a work's influence that flows along its references.
DAMPING = 0.85


def author_impact(works: DataFrame, authors: DataFrame) -> DataFrame:
    """Per loaded author: the loaded works naming them, the citations those
    works state, and the h-index. ``works`` is the searchable view. A work
    without a count has none; an author without works gets zeros."""
    cited = F.coalesce("cited_by_count", F.lit(0)).cast("long")
    credits = works.select(cited.alias("cited"), F.explode(F.array_distinct("author_ids")).alias("id"))
    levels = credits.groupBy("id", "cited").agg(F.count(F.lit(1)).alias("n"))
    # Works cited at least as often as this level, counted level by level.
    downwards = Window.partitionBy("id").orderBy(F.col("cited").desc())
    downwards = downwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = levels.withColumn("at_least", F.sum("n").over(downwards))
    impact = levels.groupBy("id").agg(
        F.sum("n").alias("n_works"),
        F.sum(F.col("n") * F.col("cited")).alias("citations"),
        F.max(F.least("cited", "at_least")).alias("h"),
    )
    return authors.select("id").join(impact, "id", "left").select(
        "id",
        F.coalesce("n_works", F.lit(0)).cast("long").alias("n_works"),
        F.coalesce("citations", F.lit(0)).cast("long").alias("citations"),
        F.greatest(F.coalesce("h", F.lit(0)), F.lit(0)).cast("int").alias("h_index"),
    )


def institution_collaborations(works: DataFrame) -> DataFrame:
    """Pairs of institutions named by the same loaded work, the smaller ID
    first, with the number of such works. Pairs are formed within a work, from
    its own distinct institutions."""
    named = works.select(F.array_sort(F.array_distinct("institution_ids")).alias("ids")).where(F.size("ids") > 1)
    firsts = named.select("ids", F.posexplode("ids").alias("at", "institution_a"))
    later = F.slice("ids", F.col("at") + 2, F.size("ids"))
    pairs = firsts.select("institution_a", F.explode(later).alias("institution_b"))
    return pairs.groupBy("institution_a", "institution_b").agg(F.count(F.lit(1)).alias("n_works"))


def work_influence(works: DataFrame, *, tolerance: float = 2e-4, steps_a_write: int = 4) -> DataFrame:
    """Influence of every loaded work in the citation network (PageRank).

    A work passes 85% of its influence to the loaded works it cites, in equal
    parts; what works without such references would pass goes to all works
    alike. The influences sum to 1, each within twice ``tolerance`` of the
    exact solution, relative to its size.

    Weight starts as 1 at every work and is passed on until what is still
    under way is too small to matter; a work's influence is its share of all
    weight received. One step is a join with the citations and a grouped sum;
    the state is written to the shared folder every ``steps_a_write`` steps.
    """
    works = written(works.select("id", F.array_distinct("referenced_works").alias("refs")), "citing-works")
    cites = works.select("id", F.explode("refs").alias("cited")).where(F.col("cited").isNotNull())
    cites = lookup_join(cites, works.select(F.col("id").alias("cited")), "cited", "left_semi")
    n_cited = F.count(F.lit(1)).over(Window.partitionBy("id"))
    flows = cites.select("id", "cited", (F.lit(DAMPING) / n_cited).alias("share"), F.lit(False).alias("own"))
    # A row from each work to itself carries its sum from step to step.
    own = works.select("id", F.col("id").alias("cited"), F.lit(0.0).alias("share"), F.lit(True).alias("own"))
    flows = written(flows.unionByName(own), "citation-flows").repartition("id").persist()
    state = works.select("id", F.lit(1.0).alias("total"), F.lit(1.0).alias("passing"), F.lit(1.0).alias("before"))
    try:
        while True:
            for _ in range(steps_a_write):
                state = _pass_on(flows, state)
            state = written(state, "influence")
            if _settled(state, tolerance):
                break
    finally:
        flows.unpersist()
    weight = state.agg(F.sum("total")).first()[0] or 1.0
    return state.select("id", (F.col("total") / F.lit(weight)).alias("influence"))


def _pass_on(flows: DataFrame, state: DataFrame) -> DataFrame:
    """One step: the weight that arrived last is passed to the cited works."""
    received = flows.join(state, "id").groupBy(F.col("cited").alias("id")).agg(
        F.sum(F.col("share") * F.col("passing")).alias("new"),
        F.max(F.when(F.col("own"), F.col("total"))).alias("old"),
        F.max(F.when(F.col("own"), F.col("passing"))).alias("before"),
    )
    return received.select("id", (F.col("old") + F.col("new")).alias("total"), F.col("new").alias("passing"), "before")


def _settled(state: DataFrame, tolerance: float) -> bool:
    """Whether all weight still to come is below ``tolerance`` of every
    work's sum. If no work's weight grew by more than a factor r < 1 in the
    last step, none ever will, and the rest is a geometric series; the weight
    of the whole network shrinks by the damping in any case."""
    alive = F.col("passing") > 1e-16
    growth = F.coalesce(F.try_divide("passing", "before"), F.lit(float("inf")))
    row = state.agg(
        F.max(F.when(alive, growth)).alias("growth"),
        F.max(F.col("passing") / F.col("total")).alias("part"),
        F.sum("passing").alias("mass"),
    ).first()
    if row["growth"] is None or row["mass"] * DAMPING / (1 - DAMPING) <= tolerance:
        return True
    return row["growth"] < 1 and row["part"] * row["growth"] / (1 - row["growth"]) <= tolerance
