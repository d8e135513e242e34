"""Lookups and counts over small made-up records, with the expected rows
written by hand."""

from __future__ import annotations

import pytest

from scholarsnap.functions.abstract import rebuild_abstract, resolve_repeated_keys
from scholarsnap.plans import catalog, search
from scholarsnap.sources.tables import SnapshotTables
from pyspark.sql import functions as F


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def works(spark):
    return spark.createDataFrame(
        [
            ("W1", 10, 2001, True, [("C1", 0.5), ("C2", 0.1)], [(("A1",), [("I1",)])]),
            ("W2", None, 1999, False, [("C1", None)], [(("A1",), [("I1",), ("I2",)]), (("A1",), None)]),
            ("W3", 10, None, None, None, None),
            ("W4", 0, 2015, True, [], []),
        ],
        "id string, cited_by_count int, publication_year int, is_retracted boolean, "
        "concepts array<struct<id: string, score: double>>, "
        "authorships array<struct<author: struct<id: string>, institutions: array<struct<id: string>>>>",
    )


@pytest.fixture(scope="module")
def concepts(spark):
    return spark.createDataFrame(
        [("C1", "one", 2, 5, [("C2", 1)]), ("C2", "two", 1, 9, [("C3", 0)]), ("C3", "three", 0, None, None)],
        "id string, display_name string, level int, works_count int, ancestors array<struct<id: string, level: int>>",
    )


def test_works_by_concept(works):
    assert [(r["id"], r["score"]) for r in search.works_by_concept(works, "C1").orderBy("id").collect()] == [
        ("W1", 0.5), ("W2", None),
    ]


def test_concepts_under_ancestor(concepts):
    assert [r["id"] for r in search.concepts_under_ancestor(concepts, "C2", None, None).collect()] == ["C1"]
    assert search.concepts_under_ancestor(concepts, "C2", 0, 1).collect() == []


def test_ranges_are_inclusive_and_skip_nulls(works):
    def found(**ranges):
        return [r["id"] for r in search.filter_ranges(works, ranges).orderBy("id").collect()]

    assert found(publication_year=(2001, 2015)) == ["W1", "W4"]
    assert found(cited_by_count=(None, 10)) == ["W1", "W3", "W4"]
    assert found(cited_by_count=(1, None), publication_year=(None, 2001)) == ["W1"]


def test_boolean_and_keyword_lookup(works):
    assert [r["id"] for r in search.lookup_exact(works, "is_retracted", [True]).orderBy("id").collect()] == ["W1", "W4"]
    assert [r["id"] for r in search.lookup_exact(works, "id", ["W3", "w1", "W3"]).collect()] == ["W3"]


def test_names_match_without_case_and_accents(spark):
    venues = spark.createDataFrame(
        [("V1", "om verlag", "x"), ("V2", "om verlag ", "om verlag"), ("V3", None, None)],
        "id string, name_key string, publisher_key string",
    )
    found = search.lookup_name(venues, "ÖM Verlag").select("id", "matched")
    assert rows(found) == [("V1", "display_name"), ("V2", "publisher")]


def test_deep_pages_continue_the_first_ones(spark):
    many = spark.range(0, 25_000, 1, 7).select(
        F.format_string("W%05d", "id").alias("id"), F.when(F.col("id") % 3 > 0, F.col("id") % 50).cast("int").alias("cited_by_count")
    )
    want = sorted((tuple(r) for r in many.collect()), key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    for size, page in [(100, 3), (10_000, 1), (100, 249), (10_000, 2), (100, 300)]:
        got = sorted(tuple(r) for r in search.page_by_number(many, size, page).collect())
        part = want[page * size:(page + 1) * size]
        assert got == [(page * size + n, *r) for n, r in enumerate(part, 1)]


def test_pages_open_only_their_part_of_a_ranking(spark, scratch):
    many = spark.range(0, 3000, 1, 7).select(F.col("id").cast("string").alias("id"), (F.col("id") % 9).cast("int").alias("cited_by_count"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranking = search.rank_works(many, f"{scratch}/ranking")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = sorted((tuple(r) for r in many.collect()), key=lambda r: (-r[1], r[0]))
    sizes = [r["rows"] for r in ranking.parts().orderBy("_part").collect()]
    assert len(sizes) == 8 and sum(sizes) == 3000
    for size, page in [(100, 0), (1000, 1), (7, 400), (10, 299), (10, 300)]:
        found = search.ranked_page(ranking, size, page)
        got = sorted(tuple(r) for r in found.collect())
        assert got == [(page * size + n, *r) for n, r in enumerate(want[page * size : (page + 1) * size], 1)]
    plan = search.ranked_page(ranking, 10, 299)._jdf.queryExecution().toString()
    assert "= 7)" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_link_table_agrees_with_the_lookups(spark, sf001, scratch):
    works = catalog.loaded(SnapshotTables(spark, sf001), "works", listed_only=False).checkpoint()
    links = search.link_works(works, f"{scratch}/links")
    view = catalog.searchable_works(works)
    work, author, institution, concept = "W3999000003", "A5000000055", "I100000199", "C43089"
    by_author = works.withColumn("author_ids", F.transform("authorships", lambda a: a["author"]["id"]))
    for target, columns, want in [
        (work, ["id", "n_times"], search.works_citing(view, work)),
        (author, ["id", "position", "publication_year"], search.works_by_author(by_author, author)),
        (institution, ["id", "publication_year"], search.works_by_institution(view, institution)),
        (concept, ["id", "score"], search.works_by_concept(works, concept)),
    ]:
        assert rows(links.with_value("target", [target]).select(columns)) == rows(want) != []
    assert links.with_value("target", ["none"]).count() == 0


def test_link_table_of_few_works(works, scratch, spark):
    links = search.link_works(works.withColumn("referenced_works", F.array(F.lit("W4"), F.lit(None), F.lit("W1"), F.lit("W4"))), f"{scratch}/links")
    got = rows(links.with_value("target", ["W4", "I1", "A1"]).where("id = 'W2'").drop("publication_year", "score"))
    assert got == [("A1", "author", "W2", 2, 1), ("I1", "institution", "W2", 1, 1), ("W4", "work", "W2", 2, 1)]


def test_repeated_words_of_a_long_abstract(spark):
    index = "{" + ",".join(f'"w{i}": [{i}]' for i in range(20_000)) + ', "w1": [30000], "w0": null, "w2": [5, 1]}'
    df = spark.createDataFrame([(index,), ('{"a": [1], "b": [0]}',)], "line string")
    parsed = F.from_json("line", "map<string,array<int>>")
    got = [r[0] for r in df.select(rebuild_abstract(resolve_repeated_keys(parsed))).collect()]
    words = [(1, "w2"), (5, "w2"), (30_000, "w1")] + [(i, f"w{i}") for i in range(3, 20_000)]
    # w2 comes before w5 at place 5: its key came first.
    assert got == [" ".join(w for _, w in sorted(words, key=lambda x: (x[0], int(x[1][1:])))), "b a"]
