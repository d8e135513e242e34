"""Ready-to-run jobs over a snapshot folder of Parquet tables.

Every job takes ``(spark, snapshot_dir)`` and returns a DataFrame. Jobs that
write (loads, quarantine, ledger, bulk files) do so in a fresh run folder
inside the cluster's shared checkpoint folder (``spark.checkpoint.dir``) and
return what they wrote, read back. Parameterised lookups take their
parameters as keyword arguments with defaults.

The snapshot folder holds ``works``, ``authors``, ``institutions``,
``venues``, ``concepts`` (parsed records with ``source_file``),
``raw_lines`` (the newest drop, unparsed), ``merged_ids``,
``snapshot_files`` (the file listing) and ``load_ledger``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarsnap.functions.abstract import rebuild_abstract
from scholarsnap.functions.ids import short_doi, short_id, short_id_list, short_key
from scholarsnap.functions.keywords import cap_keyword, fold_keyword, keyword_length
from scholarsnap.operators.joins import drop_merged as _drop_merged
from scholarsnap.operators.nested import clean_elements, drop_fields as _drop_fields, prune_empty as _prune_empty
from scholarsnap.plans import catalog, indicators, network, relevance, repair, search
from scholarsnap.plans.entities import (
    ENTITIES,
    clean_authors as _clean_authors,
    clean_authorships as _clean_authorships,
    clean_concepts as _clean_concepts,
    clean_institutions as _clean_institutions,
    clean_venues as _clean_venues,
    clean_works as _clean_works,
    custom_entity,
    spec,
)
from scholarsnap.plans.load import (
    LoadResult,
    classify,
    declared_fields,
    entity_records,
    file_report,
    kept_records,
    load_entity,
    pending_files as _pending_files,
)
from scholarsnap.session import run_dir
from scholarsnap.sinks import bulk
from scholarsnap.sinks.bulk import bulk_actions, write_bulk_ndjson
from scholarsnap.sinks.ledger import Ledger
from scholarsnap.sinks.versioned import VersionedTable, diff_versions
from scholarsnap.sources.files import data_archives
from scholarsnap.sources.lines import parse_lines
from scholarsnap.sources.merged import merged_id_sets as _merged_id_sets
from scholarsnap.sources.merged import scan_merged_ids as _scan_merged_ids
from scholarsnap.sources.tables import SnapshotTables

# The catalogue version a load writes, and the version of a full refresh.
CURRENT_VERSION = "2022_10_31"
REFRESH_VERSION = "2022_11_07"


def _t(spark: SparkSession, root: str) -> SnapshotTables:
    return SnapshotTables(spark, root)


def _seeded_ledger(spark: SparkSession, t: SnapshotTables, run: str) -> Ledger:
    """A ledger for this run, started from the snapshot's recorded marks."""
    ledger = Ledger(spark, f"{run}/load_ledger")
    ledger.seed(t.load_ledger)
    return ledger


# --- sources ------------------------------------------------------------------


def list_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Data archives of each entity: .gz files exactly one directory below
    the entity directory."""
    return data_archives(_t(spark, root).snapshot_files)


def scan_jsonl_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw works lines parsed into typed records with provenance; the text of
    lines that are not one JSON object is kept in ``corrupt``."""
    lines = _t(spark, root).raw_lines.where(F.col("entity") == "works")
    p = parse_lines(lines, "works", declared=declared_fields(spec("works")))
    parsed = F.col("_parsed")
    return p.select(
        "source_file",
        F.col("_line_no").alias("line_no"),
        parsed.alias("parsed"),
        F.when(parsed, F.col("id")).alias("id"),
        F.when(parsed, F.col("publication_year")).alias("publication_year"),
        F.when(parsed & F.col("referenced_works").isNotNull(), F.size("referenced_works")).cast("int").alias(
            "n_referenced"
        ),
        F.when(~parsed, F.col("_line")).alias("corrupt"),
    )


def scan_merged_ids(spark: SparkSession, root: str) -> DataFrame:
    """Merged-ID rows as ``(entity, id)``, the id as written."""
    return _scan_merged_ids(_t(spark, root).merged_ids)


def merged_id_sets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct merged IDs per entity in short form, with their file count."""
    return _merged_id_sets(_t(spark, root).merged_ids)


# Declared types of top-level fields, per entity.
_COMMON_DECLARED = {"id": "string", "display_name": "string", "works_count": "int", "cited_by_count": "int"}
DECLARED_TYPES = {
    "works": {
        "id": "string",
        "display_name": "string",
        "publication_year": "smallint",
        "cited_by_count": "int",
        "is_retracted": "boolean",
        # Its words are keys of the map, never fields of their own.
        "abstract_inverted_index": "map<string,array<int>>",
    },
    "authors": dict(_COMMON_DECLARED),
    "institutions": dict(_COMMON_DECLARED),
    "venues": dict(_COMMON_DECLARED),
    "concepts": {**_COMMON_DECLARED, "level": "smallint"},
}


# --- scalar functions ---------------------------------------------------------


def short_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored work IDs with their short form, and the same for host venues."""
    w = _t(spark, root).works
    return w.select(
        F.col("id").alias("value"), short_id("id").alias("short"), short_id("host_venue.id").alias("host_short")
    )


def short_doi_job(spark: SparkSession, root: str) -> DataFrame:
    """DOIs with every 'https://doi.org/' removed."""
    w = _t(spark, root).works
    return w.select("doi", short_doi("doi").alias("bare"), short_doi("ids.doi").alias("ids_bare"))


def short_id_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Reference lists with each ID shortened, order and repeats kept."""
    w = _t(spark, root).works
    refs = short_id_list("referenced_works")
    return w.select("id", refs.alias("refs"), F.when(refs.isNotNull(), F.size(refs)).cast("int").alias("n"))


def numeric_id_to_string(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines whose id is a JSON number, with the number's decimal text."""
    frames = []
    raw = _t(spark, root).raw_lines
    for e in ENTITIES:
        p = parse_lines(raw.where(F.col("entity") == e), e, declared=declared_fields(spec(e)))
        frames.append(
            p.where(F.col("_parsed") & F.col("_id_number")).select(
                "source_file", F.col("_line_no").alias("line_no"), F.lit(e).alias("entity"), F.col("id").alias("id_text")
            )
        )
    return _union(frames)


def rebuild_abstract_job(spark: SparkSession, root: str) -> DataFrame:
    """Abstract text of every works row and parsed works line."""
    t = _t(spark, root)
    rows = t.works.select("source_file", "id", rebuild_abstract("abstract_inverted_index").alias("abstract"))
    p = parse_lines(t.raw_lines.where(F.col("entity") == "works"), "works", declared=declared_fields(spec("works")))
    lines = p.where(F.col("_parsed")).select(
        "source_file", "id", rebuild_abstract("abstract_inverted_index").alias("abstract")
    )
    return rows.unionByName(lines)


def _names(t: SnapshotTables, with_publisher: bool) -> DataFrame:
    parts = [
        t.authors.select(F.lit("authors.display_name").alias("source"), F.col("display_name").alias("value")),
        t.venues.select(F.lit("venues.display_name").alias("source"), F.col("display_name").alias("value")),
    ]
    if with_publisher:
        parts.append(t.venues.select(F.lit("venues.publisher").alias("source"), F.col("publisher").alias("value")))
    return _union(parts)


def fold_keyword_job(spark: SparkSession, root: str) -> DataFrame:
    """Author and venue names with their folded search key."""
    return _names(_t(spark, root), True).select("source", "value", fold_keyword("value").alias("folded"))


def cap_keyword_job(spark: SparkSession, root: str) -> DataFrame:
    """Display names with their length and the searchable (capped) value."""
    return _names(_t(spark, root), False).select(
        "source", "value", keyword_length("value").cast("int").alias("length"), cap_keyword("value").alias("searchable")
    )


# --- nested operators and cleaners -------------------------------------------


def drop_fields(spark: SparkSession, root: str) -> DataFrame:
    """Works with the redundant top-level and nested fields removed."""
    w = _t(spark, root).works
    out = _drop_fields(
        w,
        top=["title", "ngrams_url", "cited_by_api_url", "created_date", "related_works"],
        nested={"ids": ["catalog", "doi"], "host_venue": ["issn_l", "issn", "url", "license", "version"]},
    )
    return out.select("id", "ids", "host_venue", F.lit(len(out.columns)).cast("int").alias("n_columns"))


def prune_empty(spark: SparkSession, root: str) -> DataFrame:
    """Institutions with empty top-level values turned into null."""
    inst = _t(spark, root).institutions
    p = _prune_empty(inst, keep=["source_file"])
    return p.select(
        "id",
        "country_code",
        "works_count",
        F.when(F.col("associated_institutions").isNotNull(), F.size("associated_institutions"))
        .cast("int")
        .alias("n_associated"),
        F.col("geo.region").alias("geo_region"),
    )


def clean_nested_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Works with concepts and alternate host venues cleaned element by
    element."""
    w = _t(spark, root).works.select("id", "concepts", "alternate_host_venues")
    w = clean_elements(w, "concepts", shorten=["id"], drop=["wikidata"])
    w = clean_elements(w, "alternate_host_venues", shorten=["id"])
    return w


def clean_concepts(spark: SparkSession, root: str) -> DataFrame:
    c = _clean_concepts(_t(spark, root).concepts)
    return c.select("id", "wikidata", "display_name", "description", "level", "ids", "ancestors")


def clean_institutions(spark: SparkSession, root: str) -> DataFrame:
    c = _clean_institutions(_t(spark, root).institutions)
    return c.select("id", "ror", "wikidata", "display_name", "country_code", "ids", "geo")


def clean_venues(spark: SparkSession, root: str) -> DataFrame:
    c = _clean_venues(_t(spark, root).venues)
    return c.select("id", "display_name", "publisher", "country_code", "type", "created_date", "ids")


def clean_authors(spark: SparkSession, root: str) -> DataFrame:
    c = _clean_authors(_t(spark, root).authors)
    return c.select("id", "orcid", "display_name", "ids", "last_known_institution")


def clean_authorships(spark: SparkSession, root: str) -> DataFrame:
    return _clean_authorships(_t(spark, root).works.select("id", "authorships"))


def clean_works(spark: SparkSession, root: str) -> DataFrame:
    c = _clean_works(_t(spark, root).works)
    return c.select(
        "id",
        "doi",
        "display_name",
        "type",
        "publication_year",
        "is_retracted",
        "ids",
        "host_venue",
        "biblio",
        "referenced_works",
        "abstract",
    )


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Raw concept lines held to their declared types."""
    lines = _t(spark, root).raw_lines.where(F.col("entity") == "concepts")
    p = parse_lines(lines, "concepts", declared=["level", "works_count", "cited_by_count", "updated_date"])
    return p.where(F.col("_parsed")).select(
        "source_file",
        F.col("_line_no").alias("line_no"),
        "level",
        "updated_date",
        (~F.col("_bad_type")).alias("ok"),
    )


# --- raw drop validation and quarantine --------------------------------------


def _parsed_drop(raw: DataFrame) -> DataFrame:
    frames = []
    for e in ENTITIES:
        p = parse_lines(raw.where(F.col("entity") == e), e, declared=declared_fields(spec(e)))
        frames.append(
            p.select(
                F.lit(e).alias("entity"),
                "source_file",
                F.col("_line_no").alias("line_no"),
                F.col("_line").alias("line"),
                F.when(F.col("_parsed"), short_key("id")).alias("id"),
                F.col("_reason").alias("reason"),
            )
        )
    return _union(frames)


def load_raw_drop(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the newest drop: 'ok' or 'rejected' with a reason."""
    d = _parsed_drop(_t(spark, root).raw_lines)
    return d.select(
        "entity",
        "source_file",
        "line_no",
        F.when(F.col("reason").isNull(), "ok").otherwise("rejected").alias("status"),
        "reason",
        "id",
    )


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot be loaded (raw lines of all entities, works and
    authors rows without an ID), written to a quarantine table and read
    back."""
    t = _t(spark, root)
    lines = _parsed_drop(t.raw_lines).where(F.col("reason").isNotNull()).select(
        "entity", "source_file", "line_no", "line", "reason"
    )
    frames = [lines]
    for e in ("works", "authors"):
        k = short_key("id")
        frames.append(
            t.table(e)
            .where(k.isNull() | (k == ""))
            .select(
                F.lit(e).alias("entity"),
                "source_file",
                F.lit(None).cast("bigint").alias("line_no"),
                F.lit(None).cast("string").alias("line"),
                F.lit("missing_id").alias("reason"),
            )
        )
    out = run_dir(spark, "quarantine")
    _union(frames).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# --- merged drop ---------------------------------------------------------------


def _works_merged(t: SnapshotTables) -> DataFrame:
    return t.merged_ids.where(F.col("entity") == "works")


def drop_merged(spark: SparkSession, root: str) -> DataFrame:
    """Works rows whose short ID is not in the works merged set."""
    t = _t(spark, root)
    merged = _works_merged(t).select(short_key("id").alias("id"))
    return _drop_merged(t.works, merged).select("id", "source_file", "referenced_works")


def drop_merged_raw_match(spark: SparkSession, root: str) -> DataFrame:
    """Works rows whose stored ID differs from every merged ID as written."""
    t = _t(spark, root)
    return _drop_merged(t.works, _works_merged(t).select("id"), match="raw").select("id", "source_file")


# --- loads -------------------------------------------------------------------


def _run_load(
    spark: SparkSession,
    root: str,
    entity: str,
    *,
    version: str = CURRENT_VERSION,
    ignore_ledger: bool = False,
    run: str | None = None,
    ledger: Ledger | None = None,
    merged: DataFrame | None = None,
    merged_rows: int | None = None,
    entity_spec=None,
    mark_finished: bool = True,
) -> LoadResult:
    t = _t(spark, root)
    s = entity_spec or spec(entity)
    run = run or run_dir(spark, f"load-{s.name}")
    ledger = ledger or _seeded_ledger(spark, t, run)
    if merged is None and s.has_merged_ids:
        merged = catalog.merged_set(t, s.records)
    return load_entity(
        spark,
        s,
        listing=t.snapshot_files,
        ledger=ledger,
        out_root=run,
        version=version,
        typed=t.table(s.records),
        raw_lines=t.raw_lines,
        merged_ids=merged,
        merged_rows=merged_rows,
        ignore_ledger=ignore_ledger,
        mark_finished=mark_finished,
    )


def _works_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "id",
        "doi",
        "display_name",
        "publication_year",
        "cited_by_count",
        F.col("host_venue.id").alias("host_venue_id"),
        "referenced_works",
        "abstract",
        "source_file",
    )


def load_works(spark: SparkSession, root: str) -> DataFrame:
    """Whole works load for the current version; returns the written table."""
    return _works_columns(_run_load(spark, root, "works").rows())


def _authors_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "id",
        "orcid",
        "display_name",
        "works_count",
        "cited_by_count",
        F.col("last_known_institution.id").alias("lki_id"),
        F.col("last_known_institution.country_code").alias("lki_country_code"),
        "source_file",
    )


def load_authors(spark: SparkSession, root: str) -> DataFrame:
    return _authors_columns(_run_load(spark, root, "authors").rows())


def _institutions_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "id",
        "ror",
        "display_name",
        "country_code",
        "works_count",
        F.col("ids.ror").alias("ids_ror"),
        F.col("geo.city").alias("geo_city"),
        F.col("geo.region").alias("geo_region"),
        F.col("geo.latitude").alias("geo_latitude"),
    )


def load_institutions(spark: SparkSession, root: str) -> DataFrame:
    return _institutions_columns(_run_load(spark, root, "institutions").rows())


def _venues_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "id", "display_name", "publisher", "type", "works_count", "created_date", F.col("ids.wikidata").alias("ids_wikidata")
    )


def load_venues(spark: SparkSession, root: str) -> DataFrame:
    return _venues_columns(_run_load(spark, root, "venues").rows())


def _concepts_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "id",
        "wikidata",
        "display_name",
        "description",
        "level",
        F.transform("ancestors", lambda a: a["id"]).alias("ancestor_ids"),
        F.col("ids.wikipedia").alias("ids_wikipedia"),
    )


def load_concepts(spark: SparkSession, root: str) -> DataFrame:
    return _concepts_columns(_run_load(spark, root, "concepts").rows())


def load_snapshot(spark: SparkSession, root: str, version: str = CURRENT_VERSION) -> DataFrame:
    """Load all five entities into ``version``, building the merged-ID sets
    once, and report counts per entity. The ledger is appended once, after
    all tables and the quarantine table are written."""
    t = _t(spark, root)
    run = run_dir(spark, "load-snapshot")
    ledger = _seeded_ledger(spark, t, run)
    sets_path = f"{run}/merged_id_sets"
    _merged_id_sets(t.merged_ids).write.partitionBy("entity").parquet(sets_path)
    sets = spark.read.parquet(sets_path)
    sizes = {r["entity"]: r["n"] for r in sets.groupBy("entity").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows, loaded = [], []
    for e in ENTITIES:
        s = spec(e)
        merged = sets.where(F.col("entity") == e).select("id") if s.has_merged_ids else None
        res = _run_load(
            spark, root, e, version=version, run=run, ledger=ledger, merged=merged, merged_rows=sizes.get(e, 0),
            mark_finished=False,
        )
        loaded.append(spark.read.parquet(res.pending_path).select("entity", "path", "size", "modified"))
        rep = spark.read.parquet(res.report_path)
        rows.append(
            rep.agg(
                F.count(F.lit(1)).alias("files"),
                F.coalesce(F.sum("read"), F.lit(0)).alias("read"),
                F.coalesce(F.sum("merged"), F.lit(0)).alias("merged"),
                F.coalesce(F.sum("rejected"), F.lit(0)).alias("rejected"),
                F.coalesce(F.sum("kept"), F.lit(0)).alias("kept_records"),
            ).select(F.lit(e).alias("entity"), "*", F.lit(res.table.read().count()).alias("kept"))
        )
    ledger.append(_union(loaded), version)
    out = _union(rows)
    return out.select(
        "entity",
        F.col("files").cast("bigint"),
        F.col("read").cast("bigint"),
        F.col("merged").cast("bigint"),
        F.col("rejected").cast("bigint"),
        (F.col("kept_records") - F.col("kept")).cast("bigint").alias("duplicates"),
        F.col("kept").cast("bigint"),
    )


def load_report(spark: SparkSession, root: str, version: str = CURRENT_VERSION) -> DataFrame:
    """Per pending works file: records read, merged away, rejected and kept
    (before one row per ID), including files with no record."""
    t = _t(spark, root)
    pending = _pending_files(t.snapshot_files, t.load_ledger, version, ["works"])
    records = entity_records(spec("works"), typed=t.works, raw_lines=t.raw_lines, files=pending)
    classified = classify(records, catalog.merged_set(t, "works"))
    return file_report(classified, pending)


def resume_load(spark: SparkSession, root: str, version: str = CURRENT_VERSION) -> DataFrame:
    """Run the works load twice over the same snapshot and ledger, then list
    what is still to be loaded: nothing. The second run changes no table."""
    t = _t(spark, root)
    run = run_dir(spark, "resume")
    ledger = _seeded_ledger(spark, t, run)
    for _ in range(2):
        _run_load(spark, root, "works", run=run, ledger=ledger)
    again = _pending_files(t.snapshot_files, ledger.read(), version, ["works"])
    return again.select("path", "size", "modified")


def refresh_version(spark: SparkSession, root: str, version: str = REFRESH_VERSION) -> DataFrame:
    """Full refresh of works into a new version: every listed file is
    reloaded whatever the ledger says."""
    res = _run_load(spark, root, "works", version=version, ignore_ledger=True)
    return res.rows().select("id", "doi", "updated_date", "source_file")


def pending_files(spark: SparkSession, root: str, version: str = CURRENT_VERSION) -> DataFrame:
    """Files a rerun must load, with 'new' or 'changed'."""
    t = _t(spark, root)
    return _pending_files(t.snapshot_files, t.load_ledger, version)


def record_loaded_files(spark: SparkSession, root: str, version: str = CURRENT_VERSION) -> DataFrame:
    """The ledger after marking the pending works files finished."""
    t = _t(spark, root)
    run = run_dir(spark, "ledger")
    ledger = _seeded_ledger(spark, t, run)
    pending = _pending_files(t.snapshot_files, ledger.read(), version, ["works"])
    ledger.append(pending.select("entity", "path", "size", "modified"), version)
    return ledger.marks()


def custom_cleaner(spark: SparkSession, root: str) -> DataFrame:
    """A user-defined entity, ``work_titles``, made of works records by a
    one-record-in, one-record-out cleaner and loaded like any entity."""

    def titles(df: DataFrame) -> DataFrame:
        return df.select(
            short_id("id").alias("id"),
            F.regexp_replace("display_name", r"^\s+|\s+$", "").alias("title"),
            "publication_year",
            short_doi("doi").alias("doi"),
            "updated_date",
            "source_file",
        )

    s = custom_entity("work_titles", titles, source="works")
    return _run_load(spark, root, "works", entity_spec=s, ignore_ledger=True).rows()


# --- sinks ---------------------------------------------------------------------


def write_versioned(spark: SparkSession, root: str, version: str = CURRENT_VERSION) -> DataFrame:
    """Clean venues and write them to their versioned table; returns the
    table read back."""
    cleaned = _clean_venues(_t(spark, root).venues)
    table = VersionedTable(spark, run_dir(spark, "versioned"), "venues", version)
    table.write(cleaned, merge=False)
    return table.read().select("id", "display_name", "publisher", "works_count", "created_date")


def export_bulk_ndjson(spark: SparkSession, root: str, version: str = CURRENT_VERSION) -> DataFrame:
    """Cleaned venues as action/document pairs, written as bulk files of at
    most 1000 records; returns the pairs."""
    # The document is the record itself; source_file only says which archive
    # the row came from.
    cleaned = _clean_venues(_t(spark, root).venues).drop("source_file")
    pairs = bulk_actions(cleaned, f"venues_{version}")
    out = run_dir(spark, "bulk")
    write_bulk_ndjson(pairs, f"{out}/venues")
    return pairs


def export_version(spark: SparkSession, root: str, version: str = CURRENT_VERSION) -> DataFrame:
    """Load every record of all five entities into one version, then export that
    version as bulk files; returns what the files hold."""
    t, out = _t(spark, root), run_dir(spark, "export")
    for entity in ENTITIES:
        VersionedTable(spark, out, entity, version).write(catalog.loaded(t, entity, listed_only=False), merge=False)
    return bulk.export_version(spark, out, version, ENTITIES, f"{out}/batches")


# --- audits ------------------------------------------------------------------


def late_author_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the late authors drop changes: the loaded authors are one version,
    the next one starts from its files and takes the drop, and the stored
    fingerprints of both tell added, changed and unchanged authors."""
    t = _t(spark, root)
    path = run_dir(spark, "author-versions")
    before, after = (VersionedTable(spark, path, "authors", v) for v in (CURRENT_VERSION, REFRESH_VERSION))
    before.write(catalog.loaded(t, "authors", listed_only=False), merge=False)
    after.start_from(before)
    late = classify(entity_records(spec("authors"), typed=t.late_authors), catalog.merged_set(t, "authors"))
    after.write(kept_records(late, spec("authors")), unique=True)
    return diff_versions(before, after)


def _entity_tables(t: SnapshotTables) -> dict[str, DataFrame]:
    return {e: t.table(e) for e in ENTITIES}


def _loaded_works(t: SnapshotTables) -> DataFrame:
    return catalog.loaded(t, "works", listed_only=False)


# --- networks ----------------------------------------------------------------------


def author_impact(spark: SparkSession, root: str) -> DataFrame:
    """Works, citations and h-index of every loaded author."""
    t = _t(spark, root)
    authors = catalog.loaded(t, "authors", listed_only=False)
    return network.author_impact(catalog.searchable_works(_loaded_works(t)), authors)


def institution_collaborations(spark: SparkSession, root: str) -> DataFrame:
    """Which two institutions publish together, and in how many works."""
    return network.institution_collaborations(catalog.searchable_works(_loaded_works(_t(spark, root))))


def work_influence(spark: SparkSession, root: str) -> DataFrame:
    """Influence of every work of a full refresh in the citation network."""
    return network.work_influence(catalog.loaded(_t(spark, root), "works"))


def venue_impact_factor(spark: SparkSession, root: str) -> DataFrame:
    """Two-year impact factor of every venue and year."""
    return indicators.venue_impact_factor(catalog.searchable_works(_loaded_works(_t(spark, root))))


def field_weighted_impact(spark: SparkSession, root: str) -> DataFrame:
    """Citations of every loaded work relative to its concepts and year."""
    return indicators.field_weighted_impact(catalog.searchable_works(_loaded_works(_t(spark, root))))


def similar_works(spark: SparkSession, root: str) -> DataFrame:
    """The ten works most often cited along with each work of a full refresh."""
    return indicators.similar_works(catalog.searchable_works(catalog.loaded(_t(spark, root), "works")))


def repair_merged_links(spark: SparkSession, root: str) -> DataFrame:
    """Links of loaded works, pointed past merged-away records."""
    t = _t(spark, root)
    return repair.repair_merged_links(catalog.searchable_works(_loaded_works(t)), t.merged_ids)


# --- searchable views ------------------------------------------------------------


def searchable_works(spark: SparkSession, root: str) -> DataFrame:
    return catalog.searchable_works(_loaded_works(_t(spark, root))).drop("abstract")


def searchable_authors(spark: SparkSession, root: str) -> DataFrame:
    return catalog.searchable_authors(catalog.loaded(_t(spark, root), "authors", listed_only=False))


def searchable_venues(spark: SparkSession, root: str) -> DataFrame:
    v = catalog.searchable_venues(catalog.cleaned_reference(_t(spark, root), "venues"))
    return v.drop("catalog", "wikipedia", "display_name", "publisher")


def searchable_concepts(spark: SparkSession, root: str) -> DataFrame:
    return catalog.searchable_concepts(_clean_concepts(_t(spark, root).concepts))


def searchable_institutions(spark: SparkSession, root: str) -> DataFrame:
    i = catalog.searchable_institutions(catalog.cleaned_reference(_t(spark, root), "institutions"))
    return i.drop("catalog", "wikipedia", "display_name")


# --- lookups ---------------------------------------------------------------------


def lookup_work_by_doi(
    spark: SparkSession,
    root: str,
    dois: Sequence[str] = ("10.5555/jx.2018.9000003", "10.5555/jx.2021.9000010", "10.5555/jx.2018.9000003"),
) -> DataFrame:
    w = catalog.searchable_works(_loaded_works(_t(spark, root)))
    return search.lookup_exact(w, "doi", dois).select("id", "doi", "display_name")


def retracted_works(spark: SparkSession, root: str) -> DataFrame:
    w = catalog.searchable_works(_loaded_works(_t(spark, root)))
    return search.lookup_exact(w, "is_retracted", [True]).select("id", "doi", "publication_year")


def lookup_institutions_exact(
    spark: SparkSession, root: str, country: str = "US", types: Sequence[str] = ("education", "healthcare")
) -> DataFrame:
    inst = catalog.cleaned_reference(_t(spark, root), "institutions")
    out = search.lookup_exact(inst, "type", types).where(F.col("country_code") == F.lit(country))
    return out.select("id", "display_name", "country_code", "type")


def lookup_name(spark: SparkSession, root: str, term: str = "OM VERLAG") -> DataFrame:
    v = catalog.searchable_venues(catalog.cleaned_reference(_t(spark, root), "venues"))
    return search.lookup_name(v, term).select("id", "display_name", "publisher", "matched")


def lookup_by_identifier(spark: SparkSession, root: str, values: Sequence[str] | None = None) -> DataFrame:
    """Institutions and venues by catalogue, Wikidata or Wikipedia
    identifier; without ``values``, every searchable identifier."""
    t = _t(spark, root)
    views = {"institutions": catalog.searchable_institutions, "venues": catalog.searchable_venues}
    found = [
        search.lookup_identifiers(view(catalog.cleaned_reference(t, e)), values).select(F.lit(e).alias("entity"), "*")
        for e, view in views.items()
    ]
    return _union(found)


def works_citing(spark: SparkSession, root: str, work: str = "W3999000003") -> DataFrame:
    w = catalog.searchable_works(_loaded_works(_t(spark, root)))
    return search.works_citing(w, work)


def works_by_author(spark: SparkSession, root: str, author: str = "A5000000055") -> DataFrame:
    w = _loaded_works(_t(spark, root))
    w = w.withColumn("author_ids", F.transform("authorships", lambda a: a["author"]["id"]))
    return search.works_by_author(w, author)


def works_by_institution(
    spark: SparkSession, root: str, institution: str = "I100000199", author: str | None = None
) -> DataFrame:
    w = catalog.searchable_works(_loaded_works(_t(spark, root)))
    return search.works_by_institution(w, institution, author)


def works_by_concept(spark: SparkSession, root: str, concept: str = "C43089") -> DataFrame:
    return search.works_by_concept(_loaded_works(_t(spark, root)), concept)


def concepts_under_ancestor(
    spark: SparkSession, root: str, ancestor: str = "C53894", min_level: int | None = 1, max_level: int | None = 3
) -> DataFrame:
    return search.concepts_under_ancestor(_clean_concepts(_t(spark, root).concepts), ancestor, min_level, max_level)


def filter_range(
    spark: SparkSession,
    root: str,
    year_from: int | None = 2000,
    year_to: int | None = 2015,
    min_cited: int | None = 10,
    max_cited: int | None = None,
    mag_from: int | None = None,
    mag_to: int | None = None,
) -> DataFrame:
    w = catalog.searchable_works(_loaded_works(_t(spark, root)))
    out = search.filter_ranges(
        w,
        {
            "publication_year": (year_from, year_to),
            "cited_by_count": (min_cited, max_cited),
            "mag": (mag_from, mag_to),
        },
    )
    return out.select("id", "publication_year", "cited_by_count", "mag")


def match_text(
    spark: SparkSession, root: str, query: str = "Munren, KALOHUTA", mode: str = "all", target: str = "works"
) -> DataFrame:
    t = _t(spark, root)
    if target == "works":
        return search.match_text(_loaded_works(t), ["display_name", "abstract"], query, mode)
    if target == "concepts":
        return search.match_text(_clean_concepts(t.concepts), ["description"], query, mode)
    raise ValueError("target must be 'works' or 'concepts'")


def rank_text(spark: SparkSession, root: str, queries: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The most relevant loaded works for each query; by default the names of all
    concepts are the queries."""
    t = _t(spark, root)
    if queries is None:
        queries = t.concepts.select(F.col("display_name").alias("query"))
    return relevance.rank_text(_loaded_works(t), queries, k)


def page_results(
    spark: SparkSession,
    root: str,
    page_size: int = 25,
    page: int | None = 2,
    after: tuple[int | None, str] | None = None,
) -> DataFrame:
    w = _loaded_works(_t(spark, root))
    if after is not None:
        return search.page_after(w, page_size, after[0], after[1])
    return search.page_by_number(w, page_size, page or 0)


def ranked_works_page(spark: SparkSession, root: str, page_size: int = 100, page: int = 7) -> DataFrame:
    """A page of all works by citation count, read from a stored ranking: only
    the files that hold the page are opened, however deep it is."""
    ranking = search.rank_works(_loaded_works(_t(spark, root)), run_dir(spark, "works-ranking"))
    return search.ranked_page(ranking, page_size, page)


def works_linked_to(
    spark: SparkSession, root: str, targets: Sequence[str] = ("W3999000003", "A5000000055", "I100000199", "C43089")
) -> DataFrame:
    """Works that cite a work, have an author or institution, or are about a
    concept, looked up in a table of all links that is sorted by target."""
    links = search.link_works(_loaded_works(_t(spark, root)), run_dir(spark, "works-links"))
    return links.with_value("target", targets).select("target", "kind", "id", "n_times", "position", "score")


def authors_by_institution(
    spark: SparkSession, root: str, institutions: Sequence[str] = ("I100000199", "I100003965"), country: str | None = "US"
) -> DataFrame:
    a = catalog.searchable_authors(catalog.loaded(_t(spark, root), "authors", listed_only=False))
    out = search.lookup_exact(a, "lki_id", institutions)
    if country is not None:
        out = out.where(F.col("lki_country_code") == F.lit(country))
    return out.select("id", "lki_id", "lki_country_code", "works_count")


def filter_counts_range(
    spark: SparkSession,
    root: str,
    entity: str = "authors",
    min_works: int | None = 10,
    max_works: int | None = 40,
    min_cited: int | None = None,
    max_cited: int | None = 800,
) -> DataFrame:
    t = _t(spark, root)
    views = {
        "authors": lambda: catalog.searchable_authors(catalog.loaded(t, "authors", listed_only=False)),
        "institutions": lambda: catalog.searchable_institutions(catalog.cleaned_reference(t, "institutions")),
        "venues": lambda: catalog.searchable_venues(catalog.cleaned_reference(t, "venues")),
        "concepts": lambda: catalog.searchable_concepts(_clean_concepts(t.concepts)),
    }
    if entity not in views:
        raise ValueError(f"entity must be one of {sorted(views)}")
    out = search.filter_ranges(
        views[entity](), {"works_count": (min_works, max_works), "cited_by_count": (min_cited, max_cited)}
    )
    return out.select(F.lit(entity).alias("entity"), "id", "works_count", "cited_by_count")


def oracle_sql_texts() -> dict[str, str]:
    """DuckDB SQL stating the expected result of jobs, keyed by job name (see
    ``expected_sql``); the SQL reads the snapshot tables as views named
    after them."""
    from scholarsnap.jobs.expected_sql import STATEMENTS

    return dict(STATEMENTS)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

