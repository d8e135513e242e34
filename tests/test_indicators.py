"""Recommendations, duplicate groups, links and bulk exports against plain
Python over the same rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from scholarsnap import jobs
from scholarsnap.operators.components import connected_components
from scholarsnap.plans import catalog, indicators
from scholarsnap.plans.duplicates import duplicate_works
from scholarsnap.sinks.versioned import VersionedTable
from scholarsnap.sources.tables import SnapshotTables


def most_alike(works: dict[str, list[str]], k: int) -> set[tuple]:
    citing = defaultdict(set)
    for work, refs in works.items():
        for ref in set(refs or []) & works.keys():
            citing[ref].add(work)
    both = Counter(pair for refs in works.values() for pair in combinations(sorted(set(refs or []) & works.keys()), 2))
    found = defaultdict(list)
    for (a, b), n in both.items():
        share = n / len(citing[a] | citing[b])
        found[a].append((-share, b, n))
        found[b].append((-share, a, n))
    return {(a, rank, b, n, -s) for a, others in found.items() for rank, (s, b, n) in enumerate(sorted(others)[:k], 1)}


@pytest.mark.parametrize("snapshot", ["sf001", "odd"])
def test_similar_works_are_those_cited_together(spark, request, snapshot):
    works = catalog.searchable_works(catalog.loaded(SnapshotTables(spark, request.getfixturevalue(snapshot)), "works"))
    works = works.select("id", "referenced_works").checkpoint()
    expected = most_alike({row["id"]: row["referenced_works"] for row in works.collect()}, 10)
    got = [tuple(row) for row in indicators.similar_works(works).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_similar_works_ignore_repeats_and_unknown_works(spark):
    rows = [("a", ["b", "c", "b", "gone"]), ("b", ["c", "b"]), ("c", []), ("d", ["gone", "c"])]
    got = indicators.similar_works(spark.createDataFrame(rows, "id string, referenced_works array<string>"), k=1)
    assert {tuple(row) for row in got.collect()} == {("b", 1, "c", 2, 2 / 3), ("c", 1, "b", 2, 2 / 3)}


def test_similar_works_of_often_cited_works(spark, monkeypatch):
    monkeypatch.setattr(indicators, "MOST_LISTS", 8)
    monkeypatch.setattr(indicators, "TASK_PAIRS", 50)
    works = {f"W{i:02}": [f"W{i * n % 60 // (n % 3 + 1):02}" for n in range(1, 9)] for i in range(60)}
    got = indicators.similar_works(spark.createDataFrame(list(works.items()), "id string, referenced_works array<string>"), k=3)
    assert sorted(tuple(row) for row in got.collect()) == sorted(most_alike(works, 3))


def test_pairs_of_works_are_not_shuffled(spark, capsys):
    lists = spark.createDataFrame([(1, [1, 2])], "work bigint, works array<bigint>").repartition(4, "work")
    indicators._most_alike(lists, 10).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_components_of_a_chain_and_a_star(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(60)]
    star = [("hub", f"s{n:03}") for n in range(300)] + [("s000", "s000")]
    got = connected_components(spark.createDataFrame(chain + star + star, "node string, partner string")).collect()
    assert len(got) == 61 + 301
    assert {(row["node"][0], row["root"]) for row in got} == {("c", "c000"), ("h", "hub"), ("s", "hub")}
    assert connected_components(spark.createDataFrame([], "node string, partner string")).count() == 0


def test_duplicates_are_linked_through_others(spark):
    rows = [
        ("W5", "https://doi.org/10.5/AB ", None),
        ("W2", "10.5/ab", "https://example.org/pubmed/7"),
        ("W9", None, "7"),
        ("W1", "10.5/abc", ""),
        ("W3", "", None),
        ("W4", "not a DOI", ""),
        ("W6", "not a DOI", None),
    ]
    got = duplicate_works(spark.createDataFrame(rows, "id string, doi string, pmid string"))
    assert {tuple(row) for row in got.collect()} == {("W2", "W2", 3), ("W5", "W2", 3), ("W9", "W2", 3)}


def test_export_holds_every_record_once(spark, sf0001):
    got = jobs.export_version(spark, sf0001)
    tables = SnapshotTables(spark, sf0001)
    for entity in ("works", "venues", "concepts"):
        records = catalog.loaded(tables, entity, listed_only=False).collect()
        exported = got.where(got["target"] == f"{entity}_2022_10_31").collect()
        assert sorted(row["id"] for row in exported) == sorted(row["id"] for row in records)
        documents = {row["id"]: json.loads(row["document"]) for row in exported}
        for row in records:
            document = documents[row["id"]]
            assert "source_file" not in document and document["id"] == row["id"]
            assert document.get("cited_by_count") == row["cited_by_count"]
            if row["updated_date"]:
                assert document["updated_date"] == row["updated_date"].isoformat(timespec="microseconds")


def test_export_of_a_missing_version_fails(spark, scratch):
    from scholarsnap.sinks.bulk import export_version

    assert not VersionedTable(spark, scratch, "works", "v1").exists()
    with pytest.raises(ValueError, match="nothing was loaded"):
        export_version(spark, scratch, "v1", ["works"], f"{scratch}/out")
