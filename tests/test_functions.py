"""Column functions: edge cases and laws."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scholarsnap.functions import (
    cap_keyword,
    fold_keyword,
    keyword_length,
    rebuild_abstract,
    short_doi,
    short_id,
    short_id_list,
    tokens,
)
from scholarsnap.sources.lines import parse_lines


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_short_id_edges(spark):
    cases = {
        "W1": "W1",
        "https://example.org/a/": "",
        "https://example.org/a?x=1": "a?x=1",
        None: None,
        "": "",
        "https://example.org/wiki/AC/DC": "DC",
        "4000012345": "4000012345",
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["s"] for r in df.select("v", short_id("v").alias("s")).collect()}
    assert got == cases


def test_short_doi_edges(spark):
    cases = {
        "https://doi.org/10.5555/a/b": "10.5555/a/b",
        "http://doi.org/10.1/a": "http://doi.org/10.1/a",
        "https://doi.org/https://doi.org/10.2/x": "10.2/x",
        "HTTPS://DOI.ORG/10.3/y": "HTTPS://DOI.ORG/10.3/y",
        "10.4/z": "10.4/z",
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["s"] for r in df.select("v", short_doi("v").alias("s")).collect()}
    assert got == cases


def test_short_id_list_keeps_order_and_repeats(spark):
    df = spark.createDataFrame(
        [(["https://e.org/W3", "https://e.org/W2", "https://e.org/W3"],), (None,), ([],)], "v array<string>"
    )
    got = [r["s"] for r in df.select(short_id_list("v").alias("s")).collect()]
    assert got == [["W3", "W2", "W3"], None, []]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab/:.?x", max_size=12), max_size=10))
def test_short_id_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values] or [(None,)], "v string")
    rows = df.select(short_id("v").alias("a"), short_id(short_id("v")).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)


def abstract_of(spark, index):
    # Built from JSON text: a Python dict handed to Spark does not keep its
    # entry order, while JSON parsing does (as in the snapshot files).
    text = None if index is None else json.dumps(index)
    df = spark.createDataFrame([(text,)], "j string").select(
        F.from_json("j", "map<string,array<int>>").alias("m")
    )
    return df.select(rebuild_abstract("m").alias("a")).first()["a"]


def test_rebuild_abstract_orders_by_position_then_index_order(spark):
    assert abstract_of(spark, {"z": [0], "a": [0], "m": [9]}) == "z a m"
    assert abstract_of(spark, {"a": [1, 1], "b": [0]}) == "b a a"
    assert abstract_of(spark, {"The": [0], "cat": [1, 4], "saw": [2], "the": [3]}) == "The cat saw the cat"


def test_rebuild_abstract_empty_cases(spark):
    assert abstract_of(spark, {}) is None
    assert abstract_of(spark, None) is None
    assert abstract_of(spark, {"a": []}) == ""
    assert abstract_of(spark, {"a": None, "b": [0]}) == "b"


def test_rebuild_abstract_repeated_key_in_a_line(spark):
    # A JSON object with a repeated key: the last list counts.
    lines = spark.createDataFrame(
        [("works", "f", 1, '{"id": "W1", "abstract_inverted_index": {"a": [0], "b": [1], "a": [2]}}')],
        "entity string, source_file string, line_no bigint, line string",
    )
    p = parse_lines(lines, "works")
    assert p.select(rebuild_abstract("abstract_inverted_index")).first()[0] == "b a"


@settings(max_examples=20, deadline=None)
@given(st.lists(st.sampled_from(["lo", "Ve", "mø", "ta,", "", "Ö", "x.y"]), min_size=1, max_size=30))
def test_rebuild_abstract_inverts_a_split_text(spark, words):
    text = " ".join(words)
    index: dict[str, list[int]] = {}
    for pos, w in enumerate(text.split(" ")):
        index.setdefault(w, []).append(pos)
    assert abstract_of(spark, index) == text


def test_fold_keyword_examples_and_laws(spark):
    df = spark.createDataFrame(
        [("Université Straße Øresund Łódź",), ("  ÆON Œuvre Þór Đà ð ",), (None,), ("abc 123 !?",)], "v string"
    )
    rows = df.select(
        "v",
        fold_keyword("v").alias("f"),
        fold_keyword(fold_keyword("v")).alias("ff"),
        fold_keyword(F.upper("v")).alias("fu"),
    ).collect()
    got = {r["v"]: r["f"] for r in rows}
    assert got["Université Straße Øresund Łódź"] == "universite strasse oresund lodz"
    assert got["  ÆON Œuvre Þór Đà ð "] == "  aeon oeuvre thor da d "
    assert got[None] is None
    assert got["abc 123 !?"] == "abc 123 !?"
    assert all(r["f"] == r["ff"] for r in rows)
    assert all(r["f"] == r["fu"] for r in rows if r["v"] is not None)


def test_cap_keyword_counts_code_points(spark):
    ok = "x" * 127 + "😀"
    long = "x" * 129
    df = spark.createDataFrame([(ok,), (long,), (None,)], "v string")
    rows = df.select("v", keyword_length("v").alias("n"), cap_keyword("v").alias("c")).collect()
    got = {r["v"]: (r["n"], r["c"]) for r in rows}
    assert got[ok] == (128, ok)
    assert got[long] == (129, None)
    assert got[None] == (None, None)


def test_tokens(spark):
    got = one(spark, tokens, "Munren, KALOHUTA mø-lo 42x")
    assert got == ["munren", "kalohuta", "mø", "lo", "42x"]
    assert one(spark, tokens, None) == []


def test_numeric_ids_become_text(spark):
    lines = spark.createDataFrame(
        [
            ("works", "f", 1, '{"id": 123}'),
            ("works", "f", 2, '{"id": 0}'),
            ("works", "f", 3, '{"id": "https://e.org/W7"}'),
            ("works", "f", 4, '{"id": 12.0}'),
        ],
        "entity string, source_file string, line_no bigint, line string",
    )
    rows = parse_lines(lines, "works").orderBy("_line_no").select("id", "_id_number").collect()
    assert [(r["id"], r["_id_number"]) for r in rows] == [
        ("123", True),
        ("0", True),
        ("https://e.org/W7", False),
        ("12", True),
    ]


def test_reject_reasons_in_order(spark):
    lines = [
        "",
        "   ",
        '{"id": ',
        "[1, 2]",
        '{"id": "W1"} trailing',
        '{"ident": "W2"}',
        '{"id": "https://e.org/"}',
        '{"id": "W3", "publication_year": "20x2"}',
        '{"id": "W4", "publication_year": 40000}',
        '{"id": "W5", "publication_year": "2012"}',
    ]
    df = spark.createDataFrame(
        [("works", "f", i, line) for i, line in enumerate(lines)],
        "entity string, source_file string, line_no bigint, line string",
    )
    got = [r["_reason"] for r in parse_lines(df, "works").orderBy("_line_no").collect()]
    assert got == [
        "empty",
        "empty",
        "malformed",
        "malformed",
        "malformed",
        "missing_id",
        "missing_id",
        "bad_type",
        "bad_type",
        None,
    ]


def test_a_line_is_parsed_once_and_must_be_one_object(spark):
    lines = ['{"id":"W1"}{"id":"W2"}', "{'id':'W1'}", '{"id":"W1"},{"id":"W2"}', '[{"id":"W1"}]', '{"id":"W1"},"z":{"x":1}',
             ' {"id":"W1","host_venue":"no object","doi":"d"} ']
    df = spark.createDataFrame([("works", "f", i, t) for i, t in enumerate(lines)], "entity string, source_file string, line_no bigint, line string")
    parsed = parse_lines(df, "works")
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    rows = parsed.orderBy("_line_no").select("_parsed", "id", "doi", "host_venue").collect()
    assert [tuple(r) for r in rows] == [(False, None, None, None)] * 5 + [(True, "W1", "d", None)]


def test_level_conforms_to_smallint(spark):
    lines = ['{"id": "C1", "level": "12"}', '{"id": "C2", "level": 40000}', '{"id": "C3", "level": "x"}',
             '{"id": "C4", "level": 12.7}', '{"id": "C5", "level": true}', '{"id": "C6"}']
    df = spark.createDataFrame(
        [("concepts", "f", i, line) for i, line in enumerate(lines)],
        "entity string, source_file string, line_no bigint, line string",
    )
    rows = parse_lines(df, "concepts", declared=["level"]).orderBy("_line_no").collect()
    assert [(r["level"], r["_bad_type"]) for r in rows] == [
        (12, False), (None, True), (None, True), (None, True), (None, True), (None, False)
    ]
    assert json.loads(json.dumps([r["id"] for r in rows])) == ["C1", "C2", "C3", "C4", "C5", "C6"]


def test_folding_covers_letters_with_separate_accents(spark):
    names = {"İstanbul": "istanbul", "Ħal": "hal", "Ǽ": "ae", "Ǣ": "ae", "Cafe\u0301": "cafe", "й": "й"}
    df = spark.createDataFrame([(n,) for n in names], "n string")
    once = fold_keyword("n")
    assert {r[0]: r[1] for r in df.select("n", once).collect()} == names
    assert df.where(fold_keyword(once) != once).count() == 0
