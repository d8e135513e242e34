"""A loaded version follows its tree of archives, also after an interrupted call."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from scholarsnap.plans.sync import sync_archives
from scholarsnap.sinks.versioned import VersionedTable
from scholarsnap.sources.lines import read_jsonl_files


def archive(tree: str, name: str, *records: tuple[str, str, str]) -> None:
    """Made-up venues: ID, name and day of the last change."""
    path = f"{tree}/venues/d/{name}.gz"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as out:
        for key, title, day in records:
            out.write(json.dumps({"id": f"https://example.org/{key}", "display_name": title, "updated_date": day}) + "\n")


def merge_away(tree: str, *keys: str) -> None:
    os.makedirs(f"{tree}/merged_ids/venues", exist_ok=True)
    with gzip.open(f"{tree}/merged_ids/venues/all.gz", "wt") as out:
        out.write("merge_date,id,merge_into_id\n" + "".join(f"2022-01-01,{key},V0\n" for key in keys))


def names(spark, tree: str, target: str) -> dict[str, str]:
    return {row["id"]: row["display_name"] for row in sync_archives(spark, tree, target, "v", ["venues"])["venues"].collect()}


def test_records_come_go_and_return(spark, scratch):
    tree, target = f"{scratch}/tree", f"{scratch}/target"
    archive(tree, "a", ("V1", "old", "2022-01-01"), ("V2", "two", "2022-01-01"))
    archive(tree, "b", ("V1", "new", "2022-02-01"), ("V3", "three", "2022-01-01"))
    merge_away(tree, "V2")
    assert names(spark, tree, target) == {"V1": "new", "V3": "three"}
    os.remove(f"{tree}/venues/d/b.gz")
    merge_away(tree, "V9")
    assert names(spark, tree, target) == {"V1": "old", "V2": "two"}
    os.remove(f"{tree}/venues/d/a.gz")
    assert names(spark, tree, target) == {}


def test_what_an_interrupted_call_wrote_is_withdrawn(spark, scratch, monkeypatch):
    tree, target = f"{scratch}/tree", f"{scratch}/target"
    archive(tree, "a", ("V1", "one", "2022-01-01"), ("V2", "two", "2022-01-01"))
    merge_away(tree, "V9")
    assert names(spark, tree, target) == {"V1": "one", "V2": "two"}

    archive(tree, "b", ("V1", "changed", "2022-02-01"), ("V3", "three", "2022-01-01"))
    merge_away(tree, "V2")
    write = VersionedTable.write

    def fail_at_quarantine(self, *args, **options):
        if self.entity == "quarantine":
            raise RuntimeError("interrupted")
        return write(self, *args, **options)

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "write", fail_at_quarantine)
        with pytest.raises(RuntimeError, match="interrupted"):
            names(spark, tree, target)
    table = VersionedTable(spark, target, "venues", "v")
    assert {row["id"] for row in table.read().collect()} == {"V1", "V3"}

    os.remove(f"{tree}/venues/d/b.gz")
    merge_away(tree, "V9")
    assert names(spark, tree, target) == {"V1": "one", "V2": "two"}


def test_lines_of_one_archive_are_parsed_by_many_tasks(spark, scratch):
    archive(scratch, "a", *[(f"V{n}", "made up", "2022-01-01") for n in range(200)])
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        lines = read_jsonl_files(spark, scratch, ["venues/d/a.gz"])
        shares = [row["count"] for row in lines.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()]
    finally:
        spark.conf.unset(coalesce)
    assert sum(shares) == 200 and max(shares) < 100
