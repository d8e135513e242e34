"""DataFrame operators, each checked against a brute-force computation or
an exact property on small rows built here (including odd rows)."""

from __future__ import annotations

import glob
import json
import os
from collections import deque

from pyspark.sql import functions as F

from scholarsnap.jobs import export_bulk_ndjson
from scholarsnap.operators.dedup import latest_per_id, upsert_by_id
from scholarsnap.sources.lines import parse_lines
from scholarsnap.operators.joins import checked_broadcast, drop_merged
from scholarsnap.operators.nested import drop_fields, prune_empty
from scholarsnap.operators.skew import split_hot_join


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_per_id_handles_a_hot_key_and_ignores_partitioning(spark):
    data = [("hot", f"2022-01-{d:02d}", f"f{d % 3}", d) for d in range(1, 29)] * 3
    data += [("a", "2022-01-01", "f1", 1), ("a", None, "f9", 2), ("b", None, "f1", 3), ("b", None, "f2", 4)]
    df = spark.createDataFrame(data, "id string, updated_date string, source_file string, v int")
    one = rows(latest_per_id(df.repartition(1)))
    many = rows(latest_per_id(df.repartition(7)))
    assert one == many
    got = {r[0]: r for r in one}
    assert got["hot"] == ("hot", "2022-01-28", "f1", 28)
    assert got["a"] == ("a", "2022-01-01", "f1", 1)  # a null date loses
    assert got["b"] == ("b", None, "f2", 4)  # then the greatest file wins


def test_upsert_replaces_whole_records_and_is_idempotent(spark):
    old = spark.createDataFrame(
        [("A1", "x", 1, "2022-01-01", "f0"), ("A2", "y", 2, "2022-01-01", "f0")],
        "id string, name string, n int, updated_date string, source_file string",
    )
    new = spark.createDataFrame(
        [("A1", None, 5, "2021-01-01", "f1"), ("A3", "z", 3, "2022-01-01", "f1")],
        "id string, name string, n int, updated_date string, source_file string",
    )
    once = upsert_by_id(old, new)
    twice = upsert_by_id(once, new)
    assert rows(once) == rows(twice)
    assert {r[0]: r for r in rows(once)}["A1"] == ("A1", None, 5, "2021-01-01", "f1")
    assert sorted(r[0] for r in rows(once)) == ["A1", "A2", "A3"]


def test_split_hot_join_equals_plain_join(spark):
    big = spark.createDataFrame(
        [("W1", i) for i in range(300)] + [(f"W{i}", i) for i in range(2, 40)] + [(None, -1)],
        "ref string, src int",
    )
    other = spark.createDataFrame([("W1", "x"), ("W3", "y"), ("W99", "z")], "ref string, tag string")
    for how in ("left_anti", "left_semi", "inner", "left"):
        assert rows(split_hot_join(big, other, "ref", how, share=0.1)) == rows(big.join(other, "ref", how)), how


def test_checked_broadcast_respects_the_limit(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = big.join(checked_broadcast(small, max_rows=100), "k")
        assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
        joined = big.join(checked_broadcast(small, max_rows=5), "k")
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_drop_merged_short_and_raw(spark):
    recs = spark.createDataFrame(
        [("https://example.org/W1",), ("https://example.org/W2",), (None,), ("W3",)], "id string"
    )
    merged = spark.createDataFrame([(" W1",), ("https://example.org/W2",), ("w3",)], "id string")
    short_set = merged.select(F.substring_index(F.trim("id"), "/", -1).alias("id"))
    assert sorted(r[0] or "" for r in drop_merged(recs, short_set).collect()) == ["", "W3"]
    raw = sorted(r[0] or "" for r in drop_merged(recs, merged, match="raw").collect())
    assert raw == ["", "W3", "https://example.org/W1"]


def test_prune_empty_keeps_zeros_false_and_white_space(spark):
    df = spark.createDataFrame(
        [(0, 0.0, False, " ", "", [], None, {"a": None, "b": None}, {"a": "", "b": None}, [None])],
        "i int, d double, b boolean, s string, e string, l array<int>, n string, "
        "st struct<a:string,b:string>, st2 struct<a:string,b:string>, ln array<string>",
    )
    r = prune_empty(df).first().asDict(recursive=True)
    assert r == {"i": 0, "d": 0.0, "b": False, "s": " ", "e": None, "l": None, "n": None, "st": None,
                 "st2": {"a": "", "b": None}, "ln": [None]}
    again = prune_empty(prune_empty(df)).first().asDict(recursive=True)
    assert again == r


def test_drop_fields_ignores_absent_names_and_drops_empty_parents(spark):
    df = spark.createDataFrame([(1, {"a": 1, "b": 2}, {"c": 3}, None)],
                               "x int, s struct<a:int,b:int>, t struct<c:int>, u struct<d:int>")
    out = drop_fields(df, top=["nope"], nested={"s": ["a", "zz"], "t": ["c"], "u": ["d"]})
    assert out.columns == ["x", "s"]
    assert out.first()["s"].asDict() == {"b": 2}


def brute_closure(edges):
    out = {}
    nodes = {c for c, _ in edges}
    for start in nodes:
        seen = {}
        queue = deque((a, 1) for c, a in edges if c == start)
        while queue:
            a, d = queue.popleft()
            if a in seen:
                continue
            seen[a] = d
            queue.extend((b, d + 1) for c, b in edges if c == a)
        for a, d in seen.items():
            out[(start, a)] = ((start, a) in set(edges), d)
    return out


def brute_paths(obj, prefix=""):
    out = set()
    if isinstance(obj, dict):
        for k, v in obj.items():
            p = f"{prefix}.{k}" if prefix else k
            out.add(p)
            out |= brute_paths(v, p)
    elif isinstance(obj, list):
        for v in obj:
            out |= brute_paths(v, prefix)
    return out


def test_bulk_export_files_hold_at_most_a_thousand_records(spark, sf001):
    from scholarsnap.session import shared_dir

    pairs = export_bulk_ndjson(spark, sf001)
    first = pairs.first()
    action = json.loads(first["action"])
    assert action == {"index": {"_index": "venues_2022_10_31", "_id": first["id"]}}
    assert json.loads(first["document"])["id"] == first["id"]
    files = sorted(glob.glob(os.path.join(shared_dir(spark).removeprefix("file:"), "scholarsnap", "bulk-*", "venues", "part-*")))
    assert files
    for f in files[-4:]:
        with open(f) as fh:
            assert len(fh.read().splitlines()) <= 2000


def test_one_row_per_id_agrees_with_the_full_aggregate(spark):
    from scholarsnap.operators.dedup import one_row_per_id

    data = [(f"W{i % 50}", f"2022-01-{1 + i % 28:02d}", f"f{i % 4}", i) for i in range(400)]
    data += [(f"U{i}", None, "f0", i) for i in range(30)] + [(None, None, "f0", -1), (None, None, "f0", -2)]
    df = spark.createDataFrame(data, "id string, updated_date string, source_file string, v int")
    full = rows(latest_per_id(df.where("id IS NOT NULL")))
    split = rows(one_row_per_id(df).where("id IS NOT NULL"))
    assert split == full
    assert rows(one_row_per_id(df, max_broadcast_rows=0).where("id IS NOT NULL")) == full
    for limit in (0, 1000):  # rows without a key all stay, however the rest is merged
        assert one_row_per_id(df, max_broadcast_rows=limit).where("id IS NULL").count() == 2
    unique = df.where("id LIKE 'U%'")
    assert rows(one_row_per_id(unique)) == rows(unique)


def test_page_by_key_matches_page_by_number(spark, sf001):
    from scholarsnap.plans import catalog, search
    from scholarsnap.sources.tables import SnapshotTables

    works = catalog.loaded(SnapshotTables(spark, sf001), "works").select("id", "cited_by_count").checkpoint()
    first = search.page_by_number(works, 40, 0).orderBy("rank").collect()
    second = search.page_by_number(works, 40, 1).orderBy("rank").collect()
    last = first[-1]
    by_key = search.page_after(works, 40, last["cited_by_count"], last["id"]).orderBy("rank").collect()
    assert [tuple(r) for r in by_key] == [tuple(r) for r in second]
    assert [r["rank"] for r in second] == list(range(41, 81))


def test_lookups_read_a_written_table(spark, sf0001, scratch):
    from scholarsnap.jobs import _run_load
    from scholarsnap.plans import catalog, search

    res = _run_load(spark, sf0001, "works", ignore_ledger=True, run=scratch)
    table = catalog.loaded_table(spark, scratch, "works", "2022_10_31")
    assert table.count() == res.rows().count()
    view = catalog.searchable_works(table)
    some = view.where("doi IS NOT NULL").first()
    hit = search.lookup_exact(view, "doi", [some["doi"], some["doi"]]).collect()
    assert [r["id"] for r in hit] == [some["id"]]


def test_a_line_is_judged_as_an_object_apart_from_its_fields(spark):
    lines = {
        """{"id":"W1","ids":{"mag":"abc"}}""": None,
        """{"id":"W1"}{"id":"W2"}""": "malformed",
        """{"id":"W1"} and more}""": "malformed",
        """{'id':'W3'}""": "malformed",
        """{"id":"W4","updated_date":2022}""": "bad_type",
        """{"id":"W5","updated_date":"2022-01-04"}""": None,
    }
    rows = [("works", "f", i, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "entity string, source_file string, line_no long, line string")
    got = {r["_line"]: r["_reason"] for r in parse_lines(df, "works").collect()}
    assert got == lines
