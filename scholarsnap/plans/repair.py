"""Repair of links that name merged-away records.

A load drops merged records but leaves links to them as they are. Here each
such link is pointed to the record that took the merged one's place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarsnap.functions.ids import short_key
from scholarsnap.operators.skew import lookup_join
from scholarsnap.session import written
from scholarsnap.sources.merged import merged_entity

# Link columns of the searchable works and the entity that each one names.
LINKS = {
    "referenced_works": "works",
    "author_ids": "authors",
    "institution_ids": "institutions",
    "host_venue_id": "venues",
}


def survivors(merged_rows: DataFrame) -> DataFrame:
    """``(link, survivor)`` for each merged ID that ends in an ID that was not
    merged; ``link`` is '<entity>/<short ID>'. Of several targets the latest
    merge counts, then the greatest target. IDs that merge in a circle have no
    survivor and no row.

    Every round doubles the number of merges followed, so a chain of a
    thousand merges takes ten rounds.
    """
    entity = merged_entity()
    target = short_key(F.col("merge_into_id"))
    merges = merged_rows.select(
        F.concat(entity, F.lit("/"), short_key(F.col("id"))).alias("link"),
        F.struct("merge_date", F.concat(entity, F.lit("/"), target).alias("target")).alias("merge"),
    ).where(F.col("link").isNotNull() & F.col("merge.target").isNotNull())
    chains = written(merges.groupBy("link").agg(F.max("merge")["target"].alias("target")), "merges")
    still_open = None
    while True:
        ahead = chains.select(F.col("link").alias("target"), F.col("target").alias("ahead"))
        chains = written(
            lookup_join(chains.select("link", "target"), ahead, "target", "left").select(
                "link", F.coalesce("ahead", "target").alias("target"), F.col("ahead").isNotNull().alias("open")
            ),
            "merges",
        )
        n = chains.where("open").count()
        # Chains with an end close one after the other; only circles stay open.
        if n in (0, still_open):
            break
        still_open = n
    return chains.where(~F.col("open")).select("link", F.substring_index("target", "/", -1).alias("survivor"))


def _entries(ids: Column, field: str, entity: str) -> Column:
    """Each ID of a list with its field, its place and the link it makes."""
    return F.transform(
        ids,
        lambda value, at: F.struct(
            F.lit(field).alias("field"),
            at.alias("at"),
            value.alias("value"),
            F.concat(F.lit(f"{entity}/"), value).alias("link"),
        ),
    )


def repair_merged_links(works: DataFrame, merged_rows: DataFrame) -> DataFrame:
    """The link columns of ``works`` (the searchable view) with each merged ID
    replaced by its survivor, loaded or not, and ``n_replaced``. Order, length
    and repeats of lists are kept."""
    listed = [_entries(F.array(c) if c == "host_venue_id" else F.col(c), c, entity) for c, entity in LINKS.items()]
    # The venue's entry is there even if null, so every work has a row.
    links = works.select("id", F.explode(F.concat(*listed)).alias("l")).select("id", "l.*")
    links = lookup_join(links, survivors(merged_rows), "link", "left")
    entry = F.struct("at", F.coalesce("survivor", "value").alias("value"))
    repaired = links.groupBy("id").agg(
        *[F.array_sort(F.collect_list(F.when(F.col("field") == c, entry))).alias(c) for c in LINKS],
        F.count("survivor").cast("int").alias("n_replaced"),
    )
    lists = {c: F.transform(c, lambda e: e["value"]) for c in LINKS}
    lists["host_venue_id"] = F.get(lists["host_venue_id"], 0)
    return repaired.select("id", *[column.alias(c) for c, column in lists.items()], "n_replaced")
