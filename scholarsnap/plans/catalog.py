"""Loaded entities as lazy DataFrames, and their searchable views.

``loaded`` runs the load rules (merged drop, quarantine, cleaning, one row
per ID) over every listed data archive of a snapshot without writing
anything; lookups and audits compose on top of it. On a cluster the same
views can instead be read from the versioned tables a load wrote (the
functions taking a ``DataFrame`` accept either).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarsnap.functions.keywords import search_key
from scholarsnap.plans.entities import spec
from scholarsnap.plans.load import classify, entity_records, kept_records
from scholarsnap.sources.files import data_archives
from scholarsnap.sources.merged import merged_id_sets
from scholarsnap.sources.tables import SnapshotTables


def merged_set(tables: SnapshotTables, entity: str) -> DataFrame:
    """The entity's merged IDs in short form (column ``id``)."""
    return merged_id_sets(tables.merged_ids).where(F.col("entity") == entity).select("id")


def loaded(
    tables: SnapshotTables,
    entity: str,
    *,
    raw: bool = True,
    listed_only: bool = True,
    dedup: bool = True,
    late: DataFrame | None = None,
) -> DataFrame:
    """Cleaned records of ``entity`` as a full load would write them.

    ``raw`` adds the parsed lines of the newest drop; ``listed_only`` keeps
    records of listed data archives only (the full-refresh rule). ``late``
    gives further rows of the entity's table.
    """
    s = spec(entity)
    files = data_archives(tables.snapshot_files, [entity]) if listed_only else None
    typed = tables.table(entity)
    records = entity_records(
        s,
        typed=typed if late is None else typed.unionByName(late, allowMissingColumns=True),
        raw_lines=tables.raw_lines if raw else None,
        files=files,
    )
    merged = merged_set(tables, entity) if s.has_merged_ids else None
    return kept_records(classify(records, merged), s, dedup=dedup)


def loaded_table(spark, out_root: str, entity: str, version: str) -> DataFrame:
    """The newest committed generation of a written ``<entity>_<version>``
    table: what lookups should read on a cluster instead of recomputing the
    load. Scalar filters on it reach the Parquet scan."""
    from scholarsnap.sinks.versioned import VersionedTable

    table = VersionedTable(spark, out_root, entity, version).read()
    if table is None:
        raise ValueError(f"no committed generation of {entity}_{version} under {out_root}")
    return table


def cleaned_reference(tables: SnapshotTables, entity: str) -> DataFrame:
    """A reference entity (institutions, venues, concepts) as stored: table
    rows minus merged IDs, cleaned, not reduced by ID."""
    return loaded(tables, entity, raw=False, listed_only=False, dedup=False)


def _nonnull(arr):
    return F.filter(arr, lambda x: x.isNotNull())


def _or_empty(arr):
    return F.coalesce(arr, F.array().cast("array<string>"))


def searchable_works(works: DataFrame) -> DataFrame:
    """Declared scalar fields of loaded works and the flat ID lists used by
    multi-valued filters (empty lists, not null, when nothing is left)."""
    author_ids = _nonnull(F.transform("authorships", lambda a: a["author"]["id"]))
    institution_ids = _nonnull(
        F.flatten(
            F.transform(
                F.coalesce(F.col("authorships"), F.array()),
                lambda a: F.coalesce(
                    F.transform(a["institutions"], lambda i: i["id"]), F.array().cast("array<string>")
                ),
            )
        )
    )
    concept_ids = _nonnull(F.transform("concepts", lambda c: c["id"]))
    return works.select(
        "id",
        "doi",
        "display_name",
        "publication_year",
        "type",
        "cited_by_count",
        "is_retracted",
        F.col("ids.mag").alias("mag"),
        F.col("host_venue.id").alias("host_venue_id"),
        _or_empty(author_ids).alias("author_ids"),
        _or_empty(institution_ids).alias("institution_ids"),
        _or_empty(concept_ids).alias("concept_ids"),
        _or_empty(F.col("referenced_works")).alias("referenced_works"),
        "abstract",
    )


def searchable_authors(authors: DataFrame) -> DataFrame:
    return authors.select(
        "id",
        search_key("display_name").alias("name_key"),
        "works_count",
        "cited_by_count",
        F.col("last_known_institution.id").alias("lki_id"),
        F.col("last_known_institution.country_code").alias("lki_country_code"),
        F.col("ids.mag").alias("mag"),
        F.col("ids.catalog").alias("catalog"),
    )


def searchable_institutions(institutions: DataFrame) -> DataFrame:
    return institutions.select(
        "id",
        search_key("display_name").alias("name_key"),
        "country_code",
        "type",
        "works_count",
        "cited_by_count",
        F.col("ids.mag").alias("mag"),
        F.col("ids.wikidata").alias("wikidata"),
        F.col("geo.city").alias("city"),
        F.col("ids.catalog").alias("catalog"),
        F.col("ids.wikipedia").alias("wikipedia"),
        "display_name",
    )


def searchable_venues(venues: DataFrame) -> DataFrame:
    return venues.select(
        "id",
        search_key("display_name").alias("name_key"),
        search_key("publisher").alias("publisher_key"),
        "country_code",
        "type",
        "works_count",
        "cited_by_count",
        F.col("ids.mag").alias("mag"),
        F.col("ids.wikidata").alias("wikidata"),
        F.col("ids.catalog").alias("catalog"),
        F.col("ids.wikipedia").alias("wikipedia"),
        "display_name",
        "publisher",
    )


def searchable_concepts(concepts: DataFrame) -> DataFrame:
    anc = F.coalesce(F.col("ancestors"), F.array())
    return concepts.select(
        "id",
        search_key("display_name").alias("name_key"),
        "description",
        "level",
        "wikidata",
        "works_count",
        "cited_by_count",
        F.col("ids.mag").alias("mag"),
        F.col("ids.wikipedia").alias("wikipedia"),
        F.coalesce(F.transform(F.col("ancestors"), lambda a: a["id"]), F.array().cast("array<string>")).alias(
            "ancestor_ids"
        ),
        F.coalesce(F.transform(anc, lambda a: a["level"]), F.array().cast("array<smallint>")).alias(
            "ancestor_levels"
        ),
    )
