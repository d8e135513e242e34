"""Keep a loaded version in step with its tree of gzip archives.

The target folder keeps the parsed records of every archive it has seen, so an
archive is unzipped once. When archives come, change or go, only IDs that occur in
them, or whose merged state has changed, are decided anew from the stored records
of all present archives; an older copy returns when the archive of a newer one goes.

Below the target lie, for a version: a table of each entity, ``quarantine`` with the
lines that can't be loaded, ``archives`` (the ledger) and ``merged_ids``, all
versioned tables, and ``records``, the store. What a call is about to change is
marked unsettled in the last two tables before, so that the next call repeats it if
this one doesn't finish, even if the tree has changed by then.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarsnap.functions.ids import short_key
from scholarsnap.operators.joins import checked_broadcast
from scholarsnap.plans.entities import ENTITIES, EntitySpec, spec
from scholarsnap.plans.load import classify, entity_records, kept_records, rejects
from scholarsnap.session import written
from scholarsnap.sinks.versioned import VersionedTable, new_generation
from scholarsnap.sources.files import data_archives, list_snapshot_tree
from scholarsnap.sources.lines import read_jsonl_files
from scholarsnap.sources.merged import merged_id_sets, read_merged_csv

ARCHIVES_DDL = "entity string, path string, size bigint, modified timestamp_ntz, stored_in string, settled boolean"
MERGED_DDL = "entity string, id string, settled boolean"
STATE = ["entity", "path", "size", "modified"]


def _parsed(spark: SparkSession, entity: EntitySpec, tree: str, names: list[str]) -> DataFrame:
    """Records of some archives; the text of a line is kept if it can't be loaded."""
    records = entity_records(entity, raw_lines=read_jsonl_files(spark, tree, names))
    line = F.when(F.col("_reason").isNotNull(), F.col("_line"))
    return records.withColumn("_line", line).withColumn("_key", short_key("id"))


class _Store:
    """Parsed records of one entity, a folder for each call that read archives."""

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark, self.root, self.schema = spark, root, schema

    def of(self, archives: DataFrame) -> DataFrame:
        """Stored records of ``archives`` (``path``, ``stored_in``)."""
        parts = []
        for folder in [row[0] for row in archives.select("stored_in").distinct().collect()]:
            names = archives.where(F.col("stored_in") == folder).select(F.col("path").alias("source_file"))
            records = self.spark.read.schema(self.schema).parquet(f"{self.root}/{folder}")
            parts.append(records.join(checked_broadcast(names), "source_file", "left_semi"))
        return reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], self.schema))


def sync_archives(
    spark: SparkSession, tree: str, target: str, version: str, entities: Iterable[str] = ENTITIES
) -> dict[str, DataFrame]:
    """Make ``version`` in ``target`` equal to a fresh load of ``tree`` as it stands,
    and return the entities' tables.

    ``tree`` is laid out as for ``archives.load_archives``. Per ID the latest
    ``updated_date`` of all present archives wins, then the greatest path. If nothing
    has changed since the last call, nothing is written to ``target``. Calls for one
    version must follow each other."""
    target, entities, run = target.rstrip("/"), list(entities), new_generation()
    ledger, merged_table, quarantine = (VersionedTable(spark, target, n, version) for n in ("archives", "merged_ids", "quarantine"))
    tables = {e: VersionedTable(spark, target, e, version) for e in entities}
    listed = written(data_archives(list_snapshot_tree(spark, tree), entities).select(*STATE), "archives")
    merged = written(merged_id_sets(read_merged_csv(spark, tree)).select("entity", "id"), "merged-ids")

    known = ledger.read()
    known = spark.createDataFrame([], ARCHIVES_DDL) if known is None else known
    present = known.where("settled").join(listed, STATE, "left_semi")
    gone = written(known.join(present, ["path", "stored_in"], "left_anti"), "gone-archives")
    added = written(listed.join(present, STATE, "left_anti").withColumn("stored_in", F.lit(run)), "new-archives")
    before = merged_table.read()
    before = spark.createDataFrame([], MERGED_DDL) if before is None else before
    settled = before.where("settled").select("entity", "id")
    turned = settled.exceptAll(merged).unionByName(merged.exceptAll(settled)).unionByName(before.where("NOT settled").select("entity", "id"))
    turned = written(turned.distinct(), "turned-ids")
    if ledger.exists() and gone.isEmpty() and added.isEmpty() and turned.isEmpty():
        return {e: table.read() for e, table in tables.items()}

    names: dict[str, list[str]] = {e: [] for e in entities}
    for row in added.select("entity", "path").toLocalIterator():
        names[row["entity"]].append(row["path"])
    stores = {}
    for e in entities:
        parsed = _parsed(spark, spec(e), tree, names[e])
        stores[e] = _Store(spark, f"{target}/records/{e}_{version}", parsed.schema)
        if names[e]:
            parsed.write.parquet(f"{stores[e].root}/{run}")

    present = written(present, "present-archives")
    open_ends = gone.unionByName(added, allowMissingColumns=True).withColumn("settled", F.lit(False))
    ledger.write(present.unionByName(open_ends), merge=False, key="path")
    kept_ids = settled.join(turned, ["entity", "id"], "left_anti").withColumn("settled", F.lit(True))
    merged_table.write(kept_ids.unionByName(turned.withColumn("settled", F.lit(False))), merge=False)

    live = written(present.drop("settled").unionByName(added), "live-archives")
    rejected = []
    for e, table in tables.items():
        def of_entity(df: DataFrame) -> DataFrame:
            return df.where(F.col("entity") == e)

        away = of_entity(merged).select("id") if spec(e).has_merged_ids else None
        records = stores[e].of(of_entity(live))
        unloadable = classify(records.where(F.col("_reason").isNotNull()), away)
        rejected.append(rejects(unloadable, e, version))
        touched = None
        if table.exists():
            keys = stores[e].of(of_entity(gone.unionByName(added, allowMissingColumns=True))).select(F.col("_key").alias("id"))
            touched = written(keys.unionByName(of_entity(turned).select("id")).where("id != ''").distinct(), "touched-ids")
            if touched.isEmpty():
                continue
            records = records.join(checked_broadcast(touched.select(F.col("id").alias("_key"))), "_key", "left_semi")
        records = written(classify(records, away), f"classified-{e}")
        table.write(kept_records(records, spec(e)), unique=True, withdraw=touched)

    quarantine.write(reduce(DataFrame.unionByName, rejected), merge=False, key="source_file")
    merged_table.write(merged.withColumn("settled", F.lit(True)), merge=False)
    ledger.write(live.withColumn("settled", F.lit(True)), merge=False, key="path")
    return {e: table.read() for e, table in tables.items()}
