"""Versioned tables: merges that leave other buckets alone, comparison by
stored fingerprints, and lookups that skip what can't match."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from scholarsnap import jobs
from scholarsnap.operators.dedup import latest_per_id
from scholarsnap.operators.joins import drop_merged
from scholarsnap.plans import catalog
from scholarsnap.plans.entities import clean_authors
from scholarsnap.sinks import versioned
from scholarsnap.sinks.versioned import VersionedTable, bucket_of, diff_versions
from scholarsnap.sources.tables import SnapshotTables

SCHEMA = "id string, doi string, n int, updated_date string"


def records(spark, numbers, n=0, day="1"):
    return spark.createDataFrame([(f"W{i}", f"10.1/{i * 7919 % 100003}", n, day) for i in numbers], SCHEMA)


@pytest.fixture()
def table(spark, scratch, monkeypatch):
    monkeypatch.setattr(versioned, "BUCKET_ROWS", 100)
    found = VersionedTable(spark, scratch, "works", "v1")
    found.write(records(spark, range(1000)), merge=False)
    return found


def files(table):
    return {os.path.join(d, f) for d, _, names in os.walk(f"{table.path}/data") for f in names if f.endswith(".parquet")}


def test_small_batch_leaves_other_buckets_in_place(spark, table):
    before, present = table.snapshot(), files(table)
    assert before.buckets == 10 and before.rows == 1000
    batch = records(spark, [5, 5, 1000], n=1).unionByName(records(spark, [5], n=2, day="2"))
    table.write(batch)
    after = table.snapshot()
    touched = {r[0] for r in batch.select(bucket_of("id", 10)).collect()}
    assert {b for b in after.folders if after.folders[b] != before.folders[b]} == touched
    assert present < files(table) and len(files(table)) - len(present) <= 2 * len(touched)
    rows = {r["id"]: r["n"] for r in table.read().collect()}
    assert rows == {f"W{i}": {5: 2, 1000: 1}.get(i, 0) for i in range(1001)} and after.rows == 1001


def test_merge_in_several_groups_and_with_new_columns(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "DEFAULT_BROADCAST_ROWS", 60)
    table.write(records(spark, range(900, 1100), n=3).withColumn("extra", F.lit("x")))
    rows = table.read().groupBy("n", "extra").count().collect()
    assert sorted(tuple(r) for r in rows) == [(0, None, 900), (3, "x", 200)]


def test_existing_rows_are_not_shuffled(spark, table, monkeypatch):
    plans = []
    put = VersionedTable._put

    def spy(self, generation, rows, key):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        put(self, generation, rows, key)

    monkeypatch.setattr(VersionedTable, "_put", spy)
    table.write(records(spark, [5, 1000], n=1))
    (plan,) = plans
    shuffles = [line for line in plan.splitlines() if " Exchange " in f" {line.strip(' +-:')} "]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert len(shuffles) == 1 and "REBALANCE" in shuffles[0]  # of the batch


def test_grown_table_gets_more_buckets(spark, table):
    table.write(records(spark, range(500, 9000), n=1))
    assert table.snapshot().buckets >= 90 and table.read().count() == 9000
    assert table.read().where("n = 0").count() == 500


def test_empty_table_and_missing_keys(spark, scratch):
    table = VersionedTable(spark, scratch, "works", "v1")
    assert table.read() is None and not table.exists()
    table.write(records(spark, []), merge=False)
    assert table.exists() and table.read().count() == 0 and table.read().columns == ["id", "doi", "n", "updated_date"]
    keyless = spark.createDataFrame([(None, "a", 1, "1"), (None, "b", 2, "1")], SCHEMA)
    table.write(keyless)
    table.write(records(spark, []))
    table.write(records(spark, [1]))
    assert sorted(r["doi"] for r in table.read().collect()) == ["10.1/7919", "a", "b"]


def test_versions_share_files_and_are_compared_by_fingerprints(spark, table):
    later = VersionedTable(spark, table.root, "works", "v2")
    later.start_from(table)
    assert not files(later) and later.read().count() == 1000
    later.write(records(spark, [1, 2], n=7).unionByName(records(spark, [3], day="9")).unionByName(records(spark, [2000])))
    status = {r["id"]: r["status"] for r in diff_versions(table, later).collect()}
    changed = {"W1": "changed", "W2": "changed", "W2000": "added"}
    assert status == {f"W{i}": "unchanged" for i in range(1000)} | changed
    assert {r["status"] for r in diff_versions(later, table).where("id = 'W2000'").collect()} == {"removed"}
    plan = diff_versions(table, later)._jdf.queryExecution().executedPlan().toString()
    read = {part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]}
    assert all("doi" not in columns and "n:" not in columns for columns in read)
    assert table.read().where("n = 7").count() == 0


def rows_read(df):
    """Rows that the scans of a query hand on after skipping row groups."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_lookups_skip_what_cannot_match(spark, table):
    found = table.lookup(["W17", "W17", "none"])
    assert [r["id"] for r in found.collect()] == ["W17"]
    one = table.snapshot()
    assert sum(f"{table.root}/{path}" in file for file in found.inputFiles() for path, _ in one.folders.values()) <= 2
    rows = table.read().where(F.col("doi") == "10.1/7919")
    assert rows.count() == 1
    assert rows_read(rows) < 400  # of 1000, one row group a bucket


@pytest.mark.parametrize("snapshot", ["sf001", "odd"])
def test_late_author_changes_by_brute_force(spark, request, snapshot):
    tables = SnapshotTables(spark, request.getfixturevalue(snapshot))
    ignored = {"updated_date", "source_file"}

    def contents(df):
        return {r["id"]: {k: v for k, v in r.asDict(True).items() if k not in ignored} for r in df.collect()}

    before = contents(catalog.loaded(tables, "authors", listed_only=False))
    late = clean_authors(drop_merged(tables.late_authors, catalog.merged_set(tables, "authors")))
    after = contents(latest_per_id(late.where("id IS NOT NULL AND id != ''")))
    want = {i: "added" if i not in before else "unchanged" if after.get(i, before[i]) == before[i] else "changed" for i in before | after}
    got = jobs.late_author_changes(spark, tables.root).collect()
    assert len(got) == len(want) and dict(tuple(r) for r in got) == want
    assert set(want.values()) == {"added", "changed", "unchanged"}
