"""Cleaning rules of the five catalogue entities.

Each cleaner is a ``DataFrame -> DataFrame`` function made of narrow
projections only: no join, no aggregation and no shuffle. Columns the
input lacks are skipped, so the same cleaner serves typed tables and
records parsed from JSON lines. ``source_file`` and columns starting with
'_' are provenance and are never pruned.

An ``EntitySpec`` bundles what a load needs to know about an entity: its
name, its cleaner, whether it has merged IDs, and which scalar fields are
declared with a type that a raw line must fit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scholarsnap.functions.abstract import rebuild_abstract
from scholarsnap.functions.ids import short_doi, short_id, short_id_list
from scholarsnap.operators.nested import (
    clean_elements,
    drop_fields,
    prune_empty,
    prune_nested,
    prune_struct,
    prune_struct_to_null,
    prune_value,
    shorten_columns,
    shorten_fields,
    shorten_struct,
    struct_field_names,
    transform_elements,
)

ENTITIES = ("works", "authors", "institutions", "venues", "concepts")


def provenance_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c == "source_file" or c.startswith("_")]


def _prune_top(df: DataFrame) -> DataFrame:
    return prune_empty(df, keep=provenance_columns(df))


def clean_concepts(df: DataFrame) -> DataFrame:
    """Shorten id, wikidata and ids.{catalog, wikidata, wikipedia}; drop image
    and API links, related concepts and created_date; shorten each ancestor's
    id and wikidata (order and '' kept); prune the top level. ids is not
    pruned; international and counts_by_year pass through."""
    df = shorten_columns(df, ["id", "wikidata"], short_id)
    df = shorten_struct(df, "ids", ["catalog", "wikidata", "wikipedia"], short_id)
    df = drop_fields(
        df, top=["image_url", "image_thumbnail_url", "works_api_url", "related_concepts", "created_date"]
    )
    df = clean_elements(df, "ancestors", shorten=["id", "wikidata"], prune=False)
    return _prune_top(df)


def clean_institutions(df: DataFrame) -> DataFrame:
    """Shorten id, ror, wikidata and ids.{catalog, ror, wikidata, wikipedia};
    drop images, links, associated institutions, concepts and created_date;
    prune the top level, then geo (a geo with no field left becomes null).
    ids is not pruned."""
    df = shorten_columns(df, ["id", "ror", "wikidata"], short_id)
    df = shorten_struct(df, "ids", ["catalog", "ror", "wikidata", "wikipedia"], short_id)
    df = drop_fields(
        df,
        top=[
            "image_url",
            "image_thumbnail_url",
            "works_api_url",
            "associated_institutions",
            "x_concepts",
            "created_date",
        ],
    )
    df = _prune_top(df)
    return prune_nested(df, "geo")


def clean_venues(df: DataFrame) -> DataFrame:
    """Shorten id and ids.catalog only (ids.wikidata and ids.wikipedia stay
    URLs); drop x_concepts and works_api_url; keep created_date; prune the top
    level."""
    df = shorten_columns(df, ["id"], short_id)
    df = shorten_struct(df, "ids", ["catalog"], short_id)
    df = drop_fields(df, top=["x_concepts", "works_api_url"])
    return _prune_top(df)


def clean_authors(df: DataFrame) -> DataFrame:
    """Shorten id, orcid, ids.{catalog, orcid} and last_known_institution.{id,
    ror}; drop x_concepts, works_api_url and created_date; prune the top level
    only (inside last_known_institution, '' stays)."""
    df = shorten_columns(df, ["id", "orcid"], short_id)
    df = shorten_struct(df, "ids", ["catalog", "orcid"], short_id)
    df = shorten_struct(df, "last_known_institution", ["id", "ror"], short_id)
    df = drop_fields(df, top=["x_concepts", "works_api_url", "created_date"])
    return _prune_top(df)


def clean_authorship(a: Column, et: StructType) -> Column:
    """One authorship: shorten and prune author; shorten and prune each
    institution; drop the raw affiliation; prune the authorship's own fields.
    The element itself is kept, so the list keeps its length."""
    names = struct_field_names(et)
    out = a
    if "author" in names:
        at = et["author"].dataType
        author = shorten_fields(a["author"], at, ["id", "orcid"], short_id)
        out = out.withField("author", prune_struct_to_null(author, at))
    if "institutions" in names:
        it = et["institutions"].dataType.elementType
        out = out.withField(
            "institutions",
            F.transform(
                a["institutions"],
                lambda i: prune_struct(shorten_fields(i, it, ["id", "ror"], short_id), it),
            ),
        )
    if "raw_affiliation_string" in names and len(names) > 1:
        out = out.dropFields("raw_affiliation_string")
        et = StructType([f for f in et.fields if f.name != "raw_affiliation_string"])
    # Prune the authorship's own fields; author is already null when empty.
    cleaned = out
    for f in et.fields:
        if f.name != "author":
            cleaned = cleaned.withField(f.name, prune_value(out[f.name], f.dataType))
    return cleaned


def clean_authorships(df: DataFrame) -> DataFrame:
    """Clean every authorship of a work (see ``clean_authorship``)."""
    return transform_elements(df, "authorships", clean_authorship)


def clean_works(df: DataFrame) -> DataFrame:
    """The works rules, in order:

    1. remove every 'https://doi.org/' from doi;
    2. shorten id, orcid, ids.pmid, host_venue.id and host_venue.pmid;
    3. drop title, ngrams_url, cited_by_api_url, created_date, related_works;
    4. clean authorships;
    5. clean concepts (shorten id, prune, drop wikidata) and alternate host
       venues (shorten id, prune);
    6. shorten referenced_works, keeping order and repeats;
    7. drop ids.{catalog, doi} and host_venue.{issn_l, issn, url, license,
       version};
    8. prune host_venue, biblio and open_access, then the top level;
    9. replace abstract_inverted_index by the rebuilt abstract.

    Dead work of the original rules (shortening fields that step 7 drops) is
    skipped.
    """
    df = shorten_columns(df, ["doi"], short_doi)
    df = shorten_columns(df, ["id", "orcid"], short_id)
    df = shorten_struct(df, "ids", ["pmid"], short_id)
    df = shorten_struct(df, "host_venue", ["id", "pmid"], short_id)
    df = drop_fields(df, top=["title", "ngrams_url", "cited_by_api_url", "created_date", "related_works"])
    df = clean_authorships(df)
    df = clean_elements(df, "concepts", shorten=["id"], drop=["wikidata"])
    df = clean_elements(df, "alternate_host_venues", shorten=["id"])
    df = shorten_columns(df, ["referenced_works"], short_id_list)
    df = drop_fields(
        df,
        nested={
            "ids": ["catalog", "doi"],
            "host_venue": ["issn_l", "issn", "url", "license", "version"],
        },
    )
    for name in ("host_venue", "biblio", "open_access"):
        df = prune_nested(df, name)
    df = _prune_top(df)
    if "abstract_inverted_index" in df.columns:
        df = df.withColumn("abstract", rebuild_abstract(F.col("abstract_inverted_index"))).drop(
            "abstract_inverted_index"
        )
    return df


Cleaner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class EntitySpec:
    """What a load needs to know about one entity.

    ``declared`` maps scalar fields to the Spark type a raw value must fit
    (a value that does not fit rejects its record). ``has_merged_ids`` says
    whether the merged-ID set of this entity drops records.
    """

    name: str
    cleaner: Cleaner
    declared: dict[str, str] = field(default_factory=dict)
    has_merged_ids: bool = True
    source: str | None = None

    @property
    def records(self) -> str:
        """The entity whose records this spec reads and cleans."""
        return self.source or self.name


# Declared scalar types that raw values are held to.
WORKS_DECLARED = {"publication_year": "smallint"}
CONCEPTS_DECLARED = {"level": "smallint"}

SPECS: dict[str, EntitySpec] = {
    "works": EntitySpec("works", clean_works, WORKS_DECLARED),
    "authors": EntitySpec("authors", clean_authors),
    "institutions": EntitySpec("institutions", clean_institutions),
    "venues": EntitySpec("venues", clean_venues),
    "concepts": EntitySpec("concepts", clean_concepts, CONCEPTS_DECLARED, has_merged_ids=False),
}


def spec(entity: str) -> EntitySpec:
    try:
        return SPECS[entity]
    except KeyError:
        raise ValueError(f"unknown entity {entity!r}; expected one of {sorted(SPECS)}") from None


def custom_entity(
    name: str,
    cleaner: Cleaner,
    *,
    source: str,
    declared: dict[str, str] | None = None,
    has_merged_ids: bool | None = None,
) -> EntitySpec:
    """Describe a user-defined entity: a name, the entity whose records it
    reads (``source``) and a one-record-in, one-record-out cleaner (a
    ``DataFrame -> DataFrame`` function that only projects). The whole load
    applies it like a built-in cleaner and writes ``<name>_<version>``. The
    source's merged IDs apply unless ``has_merged_ids`` says otherwise."""
    base = spec(source)
    merged = base.has_merged_ids if has_merged_ids is None else has_merged_ids
    return EntitySpec(name, cleaner, dict(declared or base.declared), merged, source)
