"""Networks among works, authors and institutions, and repaired links, on
small made-up rows with results worked out by hand or by brute force."""

from __future__ import annotations

import random

import numpy as np

from scholarsnap.plans.network import author_impact, institution_collaborations, work_influence
from scholarsnap.plans.repair import repair_merged_links, survivors
from scholarsnap.plans.search import lookup_identifiers

VIEW = (
    "id string, cited_by_count int, author_ids array<string>, institution_ids array<string>, "
    "referenced_works array<string>, host_venue_id string"
)
MERGES = "source_file string, entity string, merge_date string, id string, merge_into_id string"


def test_author_impact(spark):
    counts = {"W1": 5, "W2": 3, "W3": 3, "W4": None, "W5": 1}
    works = [(w, n, ["A1", "A1"] + (["A2"] if w == "W4" else []), [], [], None) for w, n in counts.items()]
    authors = spark.createDataFrame([("A1",), ("A2",), ("A3",)], "id string")
    got = {tuple(r) for r in author_impact(spark.createDataFrame(works, VIEW), authors).collect()}
    assert got == {("A1", 5, 12, 3), ("A2", 1, 0, 0), ("A3", 0, 0, 0)}


def test_institution_collaborations(spark):
    lists = [["I2", "I1", "I2"], ["I1", "I2", "I3"], ["I1"], [], ["i1", "I1"]]
    works = spark.createDataFrame([(f"W{n}", 0, [], ids, [], None) for n, ids in enumerate(lists)], VIEW)
    got = {tuple(r) for r in institution_collaborations(works).collect()}
    assert got == {("I1", "I2", 2), ("I1", "I3", 1), ("I2", "I3", 1), ("I1", "i1", 1)}


def solved_influence(refs: dict[str, list]) -> dict[str, float]:
    ids = sorted(refs)
    n = len(ids)
    flow = np.full((n, n), 1 / n)
    for j, v in enumerate(ids):
        cited = {c for c in refs[v] or [] if c in refs}
        if cited:
            flow[:, j] = [float(w in cited) / len(cited) for w in ids]
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))))


def test_work_influence_solves_its_equations(spark):
    draw = random.Random(5)
    networks = [
        {f"W{i}": [f"W{draw.randrange(70)}" for _ in range(draw.randrange(5))] for i in range(60)},
        {"a": ["b"], "b": ["a"], "c": ["c", "c", None], "d": None},  # circles and a self-citation
        {f"W{i}": [f"W{i + 1}"] for i in range(30)},  # a long chain
    ]
    for refs in networks:
        works = spark.createDataFrame(list(refs.items()), "id string, referenced_works array<string>")
        got = {r["id"]: r["influence"] for r in work_influence(works).collect()}
        want = solved_influence(refs)
        assert got.keys() == want.keys()
        assert max(abs(got[w] / want[w] - 1) for w in want) < 1e-3
        assert abs(sum(got.values()) - 1) < 1e-9


def test_work_influence_of_no_works(spark):
    assert work_influence(spark.createDataFrame([], "id string, referenced_works array<string>")).collect() == []


def merges(spark, rows):
    return spark.createDataFrame([(f"merged_ids/{e}/m.csv.gz", e, d, i, t) for e, d, i, t in rows], MERGES)


def test_survivors_of_chains_and_circles(spark):
    chain = [("works", "2022-01-01", f"W{i}", f"W{i + 1}") for i in range(20)]
    others = [
        ("works", "2022-01-01", "X1", "X2"), ("works", "2022-01-01", "X2", "X1"),  # a circle
        ("works", "2022-01-01", "X3", "X1"),  # a way into it
        ("works", "2022-01-01", "X4", "X4"),
        ("authors", "2022-01-01", "https://example.org/A1", " A2 "),
        ("authors", "2022-03-01", "A1", "A3"), ("authors", "2022-03-01", "A1", "A4"),
    ]
    got = {tuple(r) for r in survivors(merges(spark, chain + others)).collect()}
    assert got == {(f"works/W{i}", "W20") for i in range(20)} | {("authors/A1", "A4")}


def test_repair_keeps_lists_and_is_stable(spark):
    merged = merges(spark, [
        ("works", "2022-01-01", "W1", "W2"), ("works", "2022-01-02", "W2", "W9"),
        ("authors", "2022-01-01", "A1", "A2"), ("venues", "2022-01-01", "V1", "V2"),
    ])
    works = spark.createDataFrame([
        ("W5", 0, ["A3", "A1"], ["A1"], ["W1", None, "W3", "W1", "W2"], "V1"),
        ("W6", 0, [], [], [], None),
    ], VIEW)
    once = repair_merged_links(works, merged)
    cols = ["id", "referenced_works", "author_ids", "institution_ids", "host_venue_id", "n_replaced"]
    assert sorted(tuple(r[c] for c in cols) for r in once.collect()) == [
        ("W5", ["W9", None, "W3", "W9", "W9"], ["A3", "A2"], ["A1"], "V2", 5),
        ("W6", [], [], [], None, 0),
    ]
    again = repair_merged_links(once.drop("n_replaced"), merged)
    assert [r["n_replaced"] for r in again.collect()] == [0, 0]
    assert sorted(again.drop("n_replaced").collect()) == sorted(once.drop("n_replaced").collect())


def test_lookup_identifiers(spark):
    rows = [("I1", "a", "I1", "Q1", ""), ("I2", "b", "Q1", None, "x" * 129), ("I3", "c", "q1", "Q1 ", None)]
    df = spark.createDataFrame(rows, "id string, display_name string, catalog string, wikidata string, wikipedia string")

    def found(values=None):
        return sorted((r["id"], r["field"]) for r in lookup_identifiers(df, values).collect())

    assert found(["Q1", "Q1"]) == [("I1", "wikidata"), ("I2", "catalog")]
    assert found([""]) == [("I1", "wikipedia")]
    assert found([]) == [] and found(["x" * 129]) == []
    assert len(found()) == 6
