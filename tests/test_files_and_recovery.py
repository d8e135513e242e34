"""A real snapshot tree of gzip archives: listing, scan, merged IDs, the
whole load, and recovery (rerun, interrupted run, new version). The
records are made up for the test."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from scholarsnap.plans.archives import load_archives
from scholarsnap.plans.entities import spec
from scholarsnap.plans.load import load_entity, pending_files, quarantine_table
from scholarsnap.sinks.ledger import Ledger
from scholarsnap.sources.files import data_archives, list_snapshot_tree
from scholarsnap.sources.lines import read_jsonl_files
from scholarsnap.sources.merged import merged_id_sets, read_merged_csv


def work(wid, updated, cited=1, **extra):
    rec = {
        "id": f"https://example.org/{wid}",
        "doi": f"https://doi.org/10.5555/{wid}",
        "display_name": f"Title {wid}",
        "cited_by_count": cited,
        "updated_date": updated,
        "abstract_inverted_index": {"on": [0], wid: [1]},
    }
    rec.update(extra)
    return json.dumps(rec)


def write_gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        for line in lines:
            f.write(line + "\n")


@pytest.fixture()
def tree(scratch):
    root = os.path.join(scratch, "snapshot")
    write_gz(f"{root}/works/d1/part_000.gz", [work("W1", "2022-01-01"), work("W2", "2022-01-01"), '{"id": '])
    write_gz(f"{root}/works/d2/part_000.gz", [work("W1", "2022-02-01", cited=5), work("W3", "2022-02-01"), ""])
    write_gz(f"{root}/works/d3/part_000.gz", [work("W4", "2022-03-01")])
    write_gz(f"{root}/works/loose.gz", [work("W8", "2022-01-01")])
    write_gz(f"{root}/works/d1/deep/part_000.gz", [work("W9", "2022-01-01")])
    os.makedirs(f"{root}/works/d1", exist_ok=True)
    with open(f"{root}/works/d1/notes.txt", "w") as f:
        f.write("not data\n")
    os.makedirs(f"{root}/merged_ids/works", exist_ok=True)
    with gzip.open(f"{root}/merged_ids/works/m1.csv.gz", "wt") as f:
        f.write("merge_date,id,merge_into_id\n2022-01-01, W2,W1\n")
    return root


def run_load(spark, tree, out, ledger, version="v1"):
    listing = list_snapshot_tree(spark, tree)
    pending_paths = [
        r["path"] for r in pending_files(listing, ledger.marks(version), version, ["works"]).collect()
    ]
    lines = read_jsonl_files(spark, tree, pending_paths, line_numbers=True)
    merged = merged_id_sets(read_merged_csv(spark, tree, ["works"])).where("entity = 'works'").select("id")
    return load_entity(
        spark,
        spec("works"),
        listing=listing,
        ledger=ledger,
        out_root=out,
        version=version,
        raw_lines=lines,
        merged_ids=merged,
    )


def test_listing_keeps_only_archives_one_directory_deep(spark, tree):
    paths = sorted(r["path"] for r in data_archives(list_snapshot_tree(spark, tree)).collect())
    assert paths == ["works/d1/part_000.gz", "works/d2/part_000.gz", "works/d3/part_000.gz"]


def test_scan_keeps_provenance_and_line_numbers(spark, tree):
    lines = read_jsonl_files(spark, tree, ["works/d1/part_000.gz"], line_numbers=True)
    rows = sorted((r["source_file"], r["line_no"], r["line"][:8]) for r in lines.collect())
    assert [r[:2] for r in rows] == [("works/d1/part_000.gz", 1), ("works/d1/part_000.gz", 2), ("works/d1/part_000.gz", 3)]


def test_merged_csv_is_read_by_header(spark, tree):
    sets = merged_id_sets(read_merged_csv(spark, tree)).collect()
    assert [(r["entity"], r["id"]) for r in sets] == [("works", "W2")]


def test_whole_load_and_rerun(spark, tree, scratch):
    out = os.path.join(scratch, "out")
    ledger = Ledger(spark, os.path.join(scratch, "ledger"))
    first = run_load(spark, tree, out, ledger)
    rows = {r["id"]: r for r in first.rows().collect()}
    assert sorted(rows) == ["W1", "W3", "W4"]
    assert rows["W1"]["cited_by_count"] == 5  # the newer record wins
    assert rows["W1"]["doi"] == "10.5555/W1"
    assert rows["W1"]["abstract"] == "on W1"
    q = quarantine_table(spark, out).collect()
    assert sorted(r["reason"] for r in q) == ["empty", "malformed"]
    report = {r["path"]: (r["read"], r["merged"], r["rejected"], r["kept"]) for r in spark.read.parquet(first.report_path).collect()}
    assert report == {
        "works/d1/part_000.gz": (3, 1, 1, 1),
        "works/d2/part_000.gz": (3, 0, 1, 2),
        "works/d3/part_000.gz": (1, 0, 0, 1),
    }
    assert ledger.marks("v1").count() == 3

    # A second run finds nothing pending and changes no table.
    gen = first.table.current_generation()
    second = run_load(spark, tree, out, ledger)
    assert spark.read.parquet(second.pending_path).count() == 0
    assert sorted(r["id"] for r in second.rows().collect()) == ["W1", "W3", "W4"]
    assert quarantine_table(spark, out).count() == 2
    assert ledger.read().count() == 3
    assert second.table.current_generation() == gen


class FailingLedger(Ledger):
    """A ledger whose append dies, as if the job stopped after the data write."""

    def append(self, finished, version):
        raise RuntimeError("stopped before marking")


def test_interrupted_load_leaves_no_duplicates(spark, tree, scratch):
    out = os.path.join(scratch, "out")
    path = os.path.join(scratch, "ledger")
    with pytest.raises(RuntimeError):
        run_load(spark, tree, out, FailingLedger(spark, path))
    assert Ledger(spark, path).read().count() == 0
    rerun = run_load(spark, tree, out, Ledger(spark, path))
    ids = [r["id"] for r in rerun.rows().collect()]
    assert sorted(ids) == ["W1", "W3", "W4"]
    assert quarantine_table(spark, out).count() == 2

    once = run_load(spark, tree, os.path.join(scratch, "once"), Ledger(spark, os.path.join(scratch, "ledger2")))
    cols = ["id", "doi", "cited_by_count", "abstract", "source_file"]
    assert sorted(rerun.rows().select(cols).collect()) == sorted(once.rows().select(cols).collect())


def test_new_version_reloads_everything(spark, tree, scratch):
    out = os.path.join(scratch, "out")
    ledger = Ledger(spark, os.path.join(scratch, "ledger"))
    run_load(spark, tree, out, ledger, "v1")
    v2 = run_load(spark, tree, out, ledger, "v2")
    assert spark.read.parquet(v2.pending_path).count() == 3
    assert sorted(os.listdir(out)) == ["quarantine", "runs", "works_v1", "works_v2"]


def test_rewritten_archive_is_pending_again(spark, tree, scratch):
    ledger = Ledger(spark, os.path.join(scratch, "ledger"))
    run_load(spark, tree, os.path.join(scratch, "out"), ledger)
    write_gz(f"{tree}/works/d3/part_000.gz", [work("W4", "2022-04-01"), work("W5", "2022-04-01")])
    listing = list_snapshot_tree(spark, tree)
    again = pending_files(listing, ledger.marks("v1"), "v1", ["works"]).collect()
    assert [(r["path"], r["reason"]) for r in again] == [("works/d3/part_000.gz", "changed")]


def test_strict_load_fails_before_any_write(spark, tree, scratch):
    listing = list_snapshot_tree(spark, tree)
    lines = read_jsonl_files(spark, tree, None)
    out = os.path.join(scratch, "strict")
    with pytest.raises(ValueError):
        load_entity(spark, spec("works"), listing=listing, ledger=Ledger(spark, os.path.join(scratch, "l")),
                    out_root=out, version="v1", raw_lines=lines, strict=True)
    assert not os.path.exists(os.path.join(out, "works_v1"))


def test_scan_of_all_archives_has_no_line_numbers(spark, tree):
    lines = read_jsonl_files(spark, tree, None)
    assert lines.where(F.col("line_no").isNotNull()).count() == 0
    assert lines.select("source_file").distinct().count() == 3


def test_versioned_writes_leave_other_versions_alone(spark, scratch):
    from scholarsnap.sinks.versioned import VersionedTable

    old = VersionedTable(spark, scratch, "venues", "2022_09_30")
    old.write(spark.createDataFrame([("V1", "a")], "id string, name string"), merge=False)
    before = sorted(tuple(r) for r in old.read().collect())
    current = VersionedTable(spark, scratch, "venues", "2022_10_31")
    current.write(spark.createDataFrame([("V1", "b"), ("V2", "c")], "id string, name string"), merge=False)
    current.write(spark.createDataFrame([("V2", "d"), ("V3", "e")], "id string, name string"), merge=True)
    assert sorted(tuple(r) for r in current.read().collect()) == [("V1", "b"), ("V2", "d"), ("V3", "e")]
    assert sorted(tuple(r) for r in old.read().collect()) == before
    assert sorted(os.listdir(scratch)) == ["venues_2022_09_30", "venues_2022_10_31"]
    assert len(os.listdir(os.path.join(scratch, "venues_2022_10_31", "data"))) == 2


def files_below(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names}


def test_one_call_loads_a_tree_and_resumes(spark, tree, scratch):
    target = os.path.join(scratch, "target")

    def load():
        works = load_archives(spark, tree, target, "v1", ["works", "venues"])["works"]
        return {r["id"]: r["cited_by_count"] for r in works.collect()}

    assert load() == {"W1": 5, "W3": 1, "W4": 1}
    before = files_below(target)
    assert load() == {"W1": 5, "W3": 1, "W4": 1}
    assert files_below(target) == before  # nothing is pending, nothing is written

    write_gz(f"{tree}/works/d4/part_000.gz", [work("W1", "2021-01-01", cited=7), work("W5", "2022-05-01"), "{"])
    assert load() == {"W1": 7, "W3": 1, "W4": 1, "W5": 1}
    marks = [r["path"] for r in Ledger(spark, f"{target}/ledger").read().collect()]
    assert sorted(marks) == [f"works/d{n}/part_000.gz" for n in (1, 2, 3, 4)]
    rejects = [(r["source_file"], r["line"], r["reason"]) for r in quarantine_table(spark, target).collect()]
    assert sorted(rejects) == [
        ("works/d1/part_000.gz", '{"id": ', "malformed"),
        ("works/d2/part_000.gz", "", "empty"),
        ("works/d4/part_000.gz", "{", "malformed"),
    ]


def test_a_load_reads_each_line_once(spark, tree, scratch):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    lines = read_jsonl_files(spark, tree, None)
    load_entity(spark, spec("works"), listing=list_snapshot_tree(spark, tree), ledger=Ledger(spark, f"{scratch}/ledger"),
                out_root=f"{scratch}/out", version="v1", raw_lines=lines.mapInPandas(count, lines.schema))
    assert read.value == lines.count() == 7
