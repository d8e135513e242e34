"""Load a tree of gzip archives into a lasting folder, and resume there."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarsnap.plans.entities import ENTITIES, spec
from scholarsnap.plans.load import load_entity, pending_files
from scholarsnap.session import written
from scholarsnap.sinks.ledger import Ledger
from scholarsnap.sinks.versioned import VersionedTable
from scholarsnap.sources.files import list_snapshot_tree
from scholarsnap.sources.lines import read_jsonl_files
from scholarsnap.sources.merged import merged_id_sets, read_merged_csv


def load_archives(
    spark: SparkSession, tree: str, target: str, version: str, entities: Iterable[str] = ENTITIES
) -> dict[str, DataFrame]:
    """Load every archive below ``tree`` that ``target`` has not loaded into
    ``version`` yet, and return the entities' tables.

    ``tree`` holds ``<entity>/<directory>/<name>.gz`` (JSON lines) and
    ``merged_ids/<entity>/<name>.gz`` (CSV). ``target`` holds a table
    ``<entity>_<version>`` for each entity, the ``quarantine`` of rejected
    lines and the ``ledger`` of finished archives, which is appended last.
    Calling again loads what is new or has changed; with nothing new, nothing
    is written to ``target``. After an interrupted call, the next one does its
    work again.
    """
    target = target.rstrip("/")
    ledger = Ledger(spark, f"{target}/ledger")
    # One listing for the whole call: an archive that arrives meanwhile is
    # neither read nor marked.
    listing = written(list_snapshot_tree(spark, tree), "archives")
    todo = written(pending_files(listing, ledger.marks(version), version, entities), "pending-archives")
    merged = written(merged_id_sets(read_merged_csv(spark, tree)), "merged-ids")
    paths: dict[str, list[str]] = {e: [] for e in entities}
    for row in todo.select("entity", "path").toLocalIterator():
        paths[row["entity"]].append(row["path"])
    tables = {e: VersionedTable(spark, target, e, version) for e in paths}
    for entity, names in paths.items():
        if names or not tables[entity].exists():
            load_entity(
                spark,
                spec(entity),
                listing=listing,
                ledger=ledger,
                out_root=target,
                version=version,
                raw_lines=read_jsonl_files(spark, tree, names),
                merged_ids=merged.where(F.col("entity") == entity).select("id"),
                mark_finished=False,
            )
    if any(paths.values()):
        ledger.append(todo, version)
    return {e: table.read() for e, table in tables.items()}
