"""Record schemas of the catalogue entities and of the bookkeeping tables.

The entity schemas describe one parsed JSON line. They are used to parse
raw lines (``from_json``) and to line typed tables up with parsed lines.
``abstract_inverted_index`` is a map so that its words never become
columns; ``international`` is a map for the same reason.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# One parsed JSON line per entity, in Spark DDL.
ENTITY_DDL = {
    "works": (
        "id string, doi string, title string, display_name string, type string, "
        "publication_year smallint, publication_date date, cited_by_count int, "
        "is_retracted boolean, updated_date timestamp_ntz, "
        "ids struct<catalog:string,doi:string,pmid:string,mag:bigint>, "
        "host_venue struct<id:string,pmid:string,issn_l:string,issn:array<string>,url:string,"
        "license:string,version:string>, "
        "authorships array<struct<author:struct<id:string,orcid:string>,"
        "institutions:array<struct<id:string,ror:string>>,raw_affiliation_string:string>>, "
        "concepts array<struct<id:string,wikidata:string,score:double>>, "
        "alternate_host_venues array<struct<id:string,url:string>>, "
        "biblio struct<volume:string,issue:string>, open_access struct<is_oa:boolean,oa_url:string>, "
        "referenced_works array<string>, related_works array<string>, "
        "abstract_inverted_index map<string,array<int>>, "
        "ngrams_url string, cited_by_api_url string, created_date string"
    ),
    "authors": (
        "id string, orcid string, display_name string, works_count int, cited_by_count int, "
        "ids struct<catalog:string,orcid:string,mag:bigint>, "
        "last_known_institution struct<id:string,ror:string,display_name:string,"
        "country_code:string,type:string>, "
        "x_concepts array<struct<id:string,level:int,score:double>>, "
        "works_api_url string, created_date string, updated_date timestamp_ntz"
    ),
    "institutions": (
        "id string, ror string, wikidata string, display_name string, country_code string, "
        "type string, works_count int, cited_by_count int, created_date string, "
        "ids struct<catalog:string,ror:string,wikidata:string,wikipedia:string,mag:bigint>, "
        "geo struct<city:string,region:string,latitude:double,longitude:double>, "
        "associated_institutions array<struct<id:string,relationship:string>>, "
        "x_concepts array<struct<id:string>>, image_url string, image_thumbnail_url string, "
        "works_api_url string, updated_date timestamp_ntz"
    ),
    "venues": (
        "id string, issn_l string, display_name string, publisher string, country_code string, "
        "type string, works_count int, cited_by_count int, created_date string, "
        "ids struct<catalog:string,wikidata:string,wikipedia:string,mag:bigint>, "
        "x_concepts array<struct<id:string>>, works_api_url string, updated_date timestamp_ntz"
    ),
    "concepts": (
        "id string, wikidata string, display_name string, description string, level smallint, "
        "works_count int, cited_by_count int, updated_date timestamp_ntz, created_date string, "
        "ids struct<catalog:string,wikidata:string,wikipedia:string,mag:bigint>, "
        "ancestors array<struct<id:string,wikidata:string,level:smallint>>, "
        "counts_by_year array<struct<year:int,works_count:int,cited_by_count:int>>, "
        "international map<string,map<string,string>>, "
        "related_concepts array<struct<id:string,wikidata:string,score:double>>, "
        "image_url string, image_thumbnail_url string, works_api_url string"
    ),
}

# Lines of the newest drop as they arrive: one row per line of an archive.
RAW_LINES_DDL = "entity string, source_file string, line_no bigint, line string"

# File listing of a snapshot tree, paths relative to the snapshot root.
LISTING_DDL = "path string, entity string, size bigint, modified timestamp_ntz"

# One row per finished file of a load.
LEDGER_DDL = (
    "entity string, version string, path string, size bigint, modified timestamp_ntz, "
    "finished_at timestamp_ntz"
)

# One row per record that could not be loaded.
QUARANTINE_DDL = (
    "entity string, source_file string, line_no bigint, line string, reason string, version string"
)

# Merged-ID rows as read from the merged_ids tree.
MERGED_IDS_DDL = (
    "entity string, source_file string, merge_date date, id string, merge_into_id string"
)


def entity_schema(entity: str) -> StructType:
    try:
        ddl = ENTITY_DDL[entity]
    except KeyError:
        raise ValueError(f"no record schema for entity {entity!r}") from None
    return StructType.fromDDL(ddl)
