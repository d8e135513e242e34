"""The entity load: from a snapshot to a versioned table.

Steps, in order:

1. list the entity's data archives and keep the pending ones (no ledger
   mark of this version with equal path, size and modification time);
2. read the records of pending files: typed rows and/or raw lines, parsed
   with provenance and a reject reason;
3. classify each record: records without a short ID and unparseable lines
   are *rejected*; then records whose short ID is in the entity's merged
   set are *merged* (so a merged record is never counted as a reject); then
   records failing a declared type are *rejected*; the rest are *kept*;
4. write rejects to the quarantine table with file, line and reason;
5. clean kept records, keep one row per ID (latest ``updated_date``, then
   greatest ``source_file``) and write a new generation of
   ``<entity>_<version>``, merged by ID with the current one;
6. write the per-file load report;
7. append the pending files to the ledger, last.

A failure before step 7 leaves the files unmarked; the rerun loads them
again and the merge by ID in step 5 adds no duplicate. Records of a file
are never passed through the driver: only the pending-file list is
materialised, as a small table in the run folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarsnap.functions.ids import short_key
from scholarsnap.operators.dedup import one_row_per_id
from scholarsnap.operators.joins import DEFAULT_BROADCAST_ROWS, checked_broadcast
from scholarsnap.plans.entities import EntitySpec
from scholarsnap.schemas import QUARANTINE_DDL, entity_schema
from scholarsnap.session import written
from scholarsnap.sinks.ledger import Ledger
from scholarsnap.sinks.versioned import VersionedTable
from scholarsnap.sources.files import data_archives
from scholarsnap.sources.lines import parse_lines, typed_records

REPORT_DDL = "path string, read bigint, merged bigint, rejected bigint, kept bigint"
HELPER_COLUMNS = ["_line_no", "_line", "_parsed", "_id_number", "_bad_type", "_reason", "_key", "_disposition"]


def pending_files(listing: DataFrame, marks: DataFrame, version: str, entities=None) -> DataFrame:
    """Data archives that a load of ``version`` must read: ``(entity, path,
    size, modified, reason)``. A file is pending unless a mark of this
    version has equal entity, path, size and modified. ``reason`` is 'new'
    when the path has no mark of this version, else 'changed'. Marks of
    other versions, repeated marks and marks of unlisted files do no harm."""
    archives = data_archives(listing, entities) if entities is not None else data_archives(listing)
    current = marks.where(F.col("version") == version).select(
        "entity", "path", "size", F.col("modified").cast("timestamp_ntz").alias("modified")
    ).distinct()
    current = checked_broadcast(current)
    unmarked = archives.join(current, ["entity", "path", "size", "modified"], "left_anti")
    seen_paths = current.select("path").distinct().withColumn("_seen", F.lit(True))
    return unmarked.join(seen_paths, "path", "left").select(
        "entity",
        "path",
        "size",
        "modified",
        F.when(F.col("_seen"), F.lit("changed")).otherwise(F.lit("new")).alias("reason"),
    )


def entity_records(
    spec: EntitySpec,
    *,
    typed: DataFrame | None = None,
    raw_lines: DataFrame | None = None,
    files: DataFrame | None = None,
    file_rows: int | None = None,
) -> DataFrame:
    """Records of one entity from typed rows and raw lines, restricted to
    ``files`` (a DataFrame with ``path``) when given."""
    schema = entity_schema(spec.records)
    parts = []
    if typed is not None:
        parts.append(typed_records(typed, spec.records, schema))
    if raw_lines is not None:
        lines = raw_lines.where(F.col("entity") == spec.records)
        parts.append(parse_lines(lines, spec.records, declared=declared_fields(spec), schema=schema))
    if not parts:
        raise ValueError("give typed rows, raw lines or both")
    records = parts[0]
    for p in parts[1:]:
        records = records.unionByName(p, allowMissingColumns=True)
    if files is not None:
        keep = checked_broadcast(files.select(F.col("path").alias("_path")).distinct(), rows=file_rows)
        records = records.join(keep, F.col("source_file") == F.col("_path"), "left_semi")
    return records


def declared_fields(spec: EntitySpec) -> list[str]:
    """Fields held to their declared type: the spec's own declarations plus
    every typed top-level scalar of the record schema."""
    names = set(spec.declared)
    for f in entity_schema(spec.records).fields:
        if f.dataType.typeName() in ("short", "integer", "long", "boolean", "date", "timestamp_ntz", "double"):
            names.add(f.name)
    return sorted(names)


def classify(
    records: DataFrame,
    merged_ids: DataFrame | None,
    *,
    merged_rows: int | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``_key`` (the short ID) and ``_disposition``: 'rejected',
    'merged' or 'kept'. ``merged_ids`` is the entity's merged set (column
    ``id`` in short form) or None for an entity without merged IDs."""
    rec = records.withColumn("_key", short_key(F.col("id")))
    early_reject = F.col("_reason").isin("empty", "malformed", "missing_id")
    if merged_ids is not None:
        side = merged_ids.select(F.col("id").alias("_merged_id")).distinct().withColumn("_is_merged", F.lit(True))
        side = checked_broadcast(side, max_broadcast_rows, merged_rows)
        rec = rec.join(side, rec["_key"] == side["_merged_id"], "left").drop("_merged_id")
        is_merged = F.coalesce(F.col("_is_merged"), F.lit(False))
    else:
        is_merged = F.lit(False)
    disposition = (
        F.when(early_reject, F.lit("rejected"))
        .when(is_merged, F.lit("merged"))
        .when(F.col("_reason").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("kept"))
    )
    out = rec.withColumn("_disposition", disposition)
    return out.drop("_is_merged") if "_is_merged" in out.columns else out


def kept_records(classified: DataFrame, spec: EntitySpec, *, dedup: bool = True) -> DataFrame:
    """Cleaned kept records, one row per short ID when ``dedup``. The split
    between unique and repeated IDs happens before cleaning, so each record
    is cleaned once."""
    kept = classified.where(F.col("_disposition") == "kept").withColumn("id", F.col("_key"))
    kept = kept.drop(*[c for c in HELPER_COLUMNS if c in kept.columns])
    if not dedup:
        return spec.cleaner(kept)
    return one_row_per_id(kept, transform=spec.cleaner)


def dispositions(classified: DataFrame) -> DataFrame:
    """The narrow outcome of classification: file, line number, short ID,
    reason and disposition, with the line text kept for rejects only."""
    rejected = F.col("_disposition") == "rejected"
    return classified.select(
        "source_file",
        "_line_no",
        F.when(rejected, F.col("_line")).alias("_line"),
        "_reason",
        "_key",
        "_disposition",
    )


def rejects(classified: DataFrame, entity: str, version: str | None = None) -> DataFrame:
    """Quarantine rows: ``(entity, source_file, line_no, line, reason,
    version)``."""
    return classified.where(F.col("_disposition") == "rejected").select(
        F.lit(entity).alias("entity"),
        "source_file",
        F.col("_line_no").alias("line_no"),
        F.col("_line").alias("line"),
        F.col("_reason").alias("reason"),
        F.lit(version).cast("string").alias("version"),
    )


def file_report(classified: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: records read, merged away, rejected and kept (before one row
    per ID is chosen). Files with no record get zeros."""
    counts = classified.groupBy(F.col("source_file").alias("path")).agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("_disposition") == "merged").alias("merged"),
        F.count_if(F.col("_disposition") == "rejected").alias("rejected"),
        F.count_if(F.col("_disposition") == "kept").alias("kept"),
    )
    zero = F.lit(0).cast("bigint")
    return files.select("path").distinct().join(counts, "path", "left").select(
        "path",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("read", "merged", "rejected", "kept")],
    )


@dataclass
class LoadResult:
    entity: str
    version: str
    table: VersionedTable
    quarantine_path: str
    report_path: str
    pending_path: str

    def rows(self) -> DataFrame:
        return self.table.read()


def load_entity(
    spark: SparkSession,
    spec: EntitySpec,
    *,
    listing: DataFrame,
    ledger: Ledger,
    out_root: str,
    version: str,
    typed: DataFrame | None = None,
    raw_lines: DataFrame | None = None,
    merged_ids: DataFrame | None = None,
    merged_rows: int | None = None,
    ignore_ledger: bool = False,
    strict: bool = False,
    mark_finished: bool = True,
) -> LoadResult:
    """Load one entity into ``<out_root>/<entity>_<version>`` (see the module
    docstring for the steps). ``ignore_ledger`` reloads every listed file (a
    full refresh into a new version). ``strict`` fails before any write when
    a record is rejected. Without ``mark_finished`` the caller appends the
    pending files to the ledger. If no file is pending and the table exists,
    nothing is written to it."""
    out_root = out_root.rstrip("/")
    run = f"{out_root}/runs/{spec.name}_{version}_{_run_id()}"
    marks = ledger.marks(version)
    records_entity = spec.records
    if ignore_ledger:
        pending = data_archives(listing, [records_entity]).select(
            "entity", "path", "size", "modified", F.lit("refresh").alias("reason")
        )
    else:
        pending = pending_files(listing, marks, version, [records_entity])
    pending_path = f"{run}/pending"
    pending.write.parquet(pending_path)
    pending = spark.read.parquet(pending_path)
    n_files = pending.count()

    table = VersionedTable(spark, out_root, spec.name, version)
    quarantine_path, report_path = f"{out_root}/quarantine", f"{run}/report"
    result = LoadResult(spec.name, version, table, quarantine_path, report_path, pending_path)
    if not n_files and table.exists():
        spark.createDataFrame([], REPORT_DDL).write.parquet(report_path)
        return result

    records = entity_records(spec, typed=typed, raw_lines=raw_lines, files=pending, file_rows=n_files)
    classified = classify(records, merged_ids if spec.has_merged_ids else None, merged_rows=merged_rows)

    # The only read of the source: archives are unzipped and parsed once, and
    # every later step takes the columns it needs from here.
    classified = written(classified, f"classified-{spec.name}")
    outcome = dispositions(classified)
    if strict and outcome.where(F.col("_disposition") == "rejected").limit(1).count():
        raise ValueError(f"{spec.name}: rejected records found; nothing was written")

    table.write(kept_records(classified, spec), merge=True, unique=True, about_rows=classified.count())

    # An interrupted load may have written its rejects already.
    rejected = rejects(outcome, spec.name, version)
    known = quarantine_table(spark, out_root).select([F.col(c).alias(f"_{c}") for c in rejected.columns])
    same = reduce(and_, [rejected[c].eqNullSafe(known[f"_{c}"]) for c in rejected.columns])
    rejected = written(rejected.join(known, same, "left_anti"), "rejects")
    rejected.write.mode("append").parquet(quarantine_path)

    file_report(outcome, pending).write.parquet(report_path)

    if mark_finished:
        ledger.append(pending.select("entity", "path", "size", "modified"), version)
    return result


def _run_id() -> str:
    from scholarsnap.sinks.versioned import new_generation

    return new_generation()


def quarantine_table(spark: SparkSession, out_root: str) -> DataFrame:
    from scholarsnap.sinks.versioned import path_missing

    try:
        return spark.read.schema(QUARANTINE_DDL).parquet(f"{out_root.rstrip('/')}/quarantine")
    except Exception as exc:
        if path_missing(exc):
            return spark.createDataFrame([], QUARANTINE_DDL)
        raise
