"""Works that the catalogue holds under several IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarsnap.functions.ids import short_key
from scholarsnap.operators.components import connected_components
from scholarsnap.operators.skew import lookup_join
from scholarsnap.session import written


def doi_key(doi: Column) -> Column:
    """What DOIs are compared by: the text from the first '10.' on, trimmed and in
    lower case; empty if there is none."""
    return F.lower(F.regexp_extract(doi, r"(?s)10\.(?:.*\S)?", 0))


def duplicate_works(works: DataFrame) -> DataFrame:
    """Groups of works (``id``, ``doi``, ``pmid``) that share a DOI or a PubMed
    number, directly or through other works.

    One row per work of such a group, with the group's smallest ID and its number
    of works. Null and empty identifiers match nothing."""
    names = F.array(
        F.struct(F.lit("doi").alias("kind"), doi_key(F.col("doi")).alias("value")),
        F.struct(F.lit("pmid").alias("kind"), short_key(F.col("pmid")).alias("value")),
    )
    named = written(works.select("id", F.explode(names).alias("name")).where("name.value != ''"), "work-identifiers")
    shared = named.groupBy("name").agg(F.min("id").alias("partner"), F.count("*").alias("n")).where("n > 1")
    links = lookup_join(named, written(shared, "shared-identifiers"), "name", "inner")
    groups = connected_components(links.select(F.col("id").alias("node"), "partner"))
    groups = written(groups.select(F.col("node").alias("id"), F.col("root").alias("group_id")), "duplicate-works")
    sizes = written(groups.groupBy("group_id").agg(F.count("*").alias("n_works")), "duplicate-sizes")
    return lookup_join(groups, sizes, "group_id", "inner").select("id", "group_id", "n_works")
