"""Citation indicators and recommendations from the loaded works.

Citations are counted per cited work and year, or per pair of works, before
they are joined with anything, so a work that a third of the catalogue cites
costs each task a few rows. All functions take the searchable view of the works
(``catalog.searchable_works``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarsnap.operators.skew import lookup_join
from scholarsnap.session import written

# A work's number takes so many bits of an integer; the bits above hold how often it is cited.
NUMBER_BITS = 32
# Pairs of works that a task counts, and the most lists of one work that a task gets.
TASK_PAIRS, MOST_LISTS = 2_000_000, 100_000


def venue_impact_factor(works: DataFrame) -> DataFrame:
    """Per venue and year: the works it published in the two years before
    (``n_items``), the citations that works of the year give them, and the ratio.

    Years end with the latest publication year of any work. A citation counts once
    per pair of works. Works without a year are left out; those without a venue
    only cite."""
    year = F.col("publication_year").cast("int").alias("year")
    refs = F.array_distinct("referenced_works").alias("refs")
    works = written(works.select("id", F.col("host_venue_id").alias("venue_id"), year, refs).where("year IS NOT NULL"), "dated-works")
    latest = works.agg(F.max("year")).first()[0]
    items = works.where("venue_id IS NOT NULL").select("id", "venue_id", F.col("year").alias("published"))
    following = F.explode(F.array(F.col("published") + 1, F.col("published") + 2)).alias("year")
    published = items.select("venue_id", following, F.lit(1).alias("items"), F.lit(0).cast("long").alias("citations"))

    cited = works.select("year", F.explode("refs").alias("id")).groupBy("id", "year").agg(F.count("*").alias("citations"))
    cited = cited.join(items, "id").where((F.col("year") - F.col("published")).between(1, 2))
    counts = published.where(F.col("year") <= F.lit(latest)).unionByName(
        cited.select("venue_id", "year", F.lit(0).alias("items"), "citations")
    )
    totals = counts.groupBy("venue_id", "year").agg(F.sum("items").alias("n_items"), F.sum("citations").alias("n_citations"))
    return totals.withColumn("impact_factor", F.col("n_citations") / F.col("n_items"))


def field_weighted_impact(works: DataFrame) -> DataFrame:
    """Per work: its citations relative to those of works on the same concept from
    the same year, averaged over its concepts; 1 is average.

    ``n_groups`` counts the work's concepts. ``impact`` is null if the work has no
    year or concept, or if no work on its concepts was cited."""
    cited = F.coalesce("cited_by_count", F.lit(0)).cast("long").alias("cited")
    year, concepts = F.col("publication_year"), F.array_distinct("concept_ids")
    fields = F.when(year.isNotNull(), F.transform(concepts, lambda c: F.struct(c.alias("concept"), year.alias("year"))))
    works = written(works.select("id", cited, fields.alias("fields")), "works-by-field")
    members = works.select("id", "cited", F.explode("fields").alias("field"))
    means = written(members.groupBy("field").agg(F.avg("cited").alias("mean")), "field-means")
    relative = F.when(F.col("mean") != 0, F.col("cited") / F.col("mean"))
    rated = lookup_join(members, means, "field", "inner").groupBy("id").agg(
        F.count("*").cast("int").alias("n_groups"), F.avg(relative).alias("impact")
    )
    apart = works.where("fields IS NULL OR size(fields) = 0")
    return rated.unionByName(apart.select("id", F.lit(0).alias("n_groups"), F.lit(None).cast("double").alias("impact")))


def similar_works(works: DataFrame, k: int = 10) -> DataFrame:
    """For every work the ``k`` others that are most often cited along with it.

    ``similarity`` is the number of works citing both (``n_both``) over the number
    citing either. Equal values are ranked by ID. References to works that aren't
    in ``works`` don't count; a work never cited with another has no row.

    Every work gets the lists of those citing it and counts what else they hold, so
    the cost grows with the square of a list's length. Works are numbered in the order
    of their IDs; lists hold the number of citing works and the number of the work in
    one integer, and only they are shuffled."""
    works = written(works.select("id", F.array_distinct("referenced_works").alias("refs")), "citing-works")
    cites = works.select("id", F.explode("refs").alias("cited"))
    known = cites.groupBy("cited").agg(F.count("*").alias("n_citing"))
    known = known.join(works.select(F.col("id").alias("cited")), "cited", "left_semi")
    known = written(_numbered(known, "cited"), "cited-works")
    packed = known.select("cited", (F.shiftleft("n_citing", NUMBER_BITS) + F.col("number")).alias("work"))
    cites = lookup_join(cites.where("id IS NOT NULL"), packed, "cited", "inner")
    lists = cites.groupBy("id").agg(F.collect_list("work").alias("works")).where(F.size("works") > 1)
    lists = written(lists.select("works", F.size("works").cast("long").alias("n")), "known-citations")

    n_pairs = lists.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    lists = lists.select(F.explode("works").alias("work"), "works")
    often = F.shiftright("work", NUMBER_BITS) > MOST_LISTS
    # All pairs of a work meet in one task, except for works that very many cite.
    ranked = _most_alike(lists.where(~often).repartition(n_pairs // TASK_PAIRS + 1, "work"), k)
    ranked = ranked.unionByName(_most_alike(lists.where(often), k))
    ranked = lookup_join(ranked, known.select(F.col("number").alias("other"), F.col("cited").alias("similar_id")), "other", "inner")
    ranked = ranked.join(known.select(F.col("number").alias("work"), F.col("cited").alias("id")), "work")
    return ranked.select("id", "rank", "similar_id", "n_both", "similarity")


def _numbered(df: DataFrame, by: str) -> DataFrame:
    """``df`` with a ``number`` from 0 for each row, in the order of ``by``."""
    rows = written(df.orderBy(by).withColumn("place", F.monotonically_increasing_id()), "sorted-rows")
    # The generated number holds the partition above bit 33, the place in it below.
    rows = rows.withColumn("part", F.shiftright("place", 33))
    earlier = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    parts = rows.groupBy("part").count().select("part", earlier.alias("earlier"))
    number = F.col("earlier") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(parts), "part").withColumn("number", number).drop("part", "place", "earlier")


def _most_alike(lists: DataFrame, k: int) -> DataFrame:
    """The ``k`` works most often listed along with each ``work``, by number."""
    pairs = lists.select("work", F.explode("works").alias("other")).where("work != other")
    pairs = pairs.groupBy("work", "other").agg(F.count("*").alias("n_both"))
    n_each = F.shiftright("work", NUMBER_BITS) + F.shiftright("other", NUMBER_BITS)
    pairs = pairs.withColumn("similarity", F.col("n_both") / (n_each - F.col("n_both")))
    number = F.lit((1 << NUMBER_BITS) - 1)
    best_first = Window.partitionBy("work").orderBy(F.desc("similarity"), F.col("other").bitwiseAND(number))
    ranked = pairs.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.withColumns({c: F.col(c).bitwiseAND(number) for c in ("work", "other")})
