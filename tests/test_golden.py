"""Golden records: one raw line per entity and its cleaned record, traced
by hand from the cleaning rules. Compared as parsed JSON (null fields
omitted). The records are made up for the test; the self-ID field of
``ids`` is named ``catalog`` as in the snapshot tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from scholarsnap.plans.entities import spec
from scholarsnap.sources.lines import parse_lines

GOLDEN = {
    "concepts": (
        '{"id":"https://example.org/C1","wikidata":"https://example.org/wiki/Q1","display_name":"AC/DC",'
        '"description":"","level":0,"ids":{"catalog":"https://example.org/C1",'
        '"wikipedia":"https://example.org/wiki/AC/DC","mag":7},"ancestors":[{"id":"https://example.org/C0",'
        '"wikidata":"","level":0}],"related_concepts":[{"id":"https://example.org/C2"}],"image_url":"x",'
        '"created_date":"2020-01-01"}',
        {
            "id": "C1",
            "wikidata": "Q1",
            "display_name": "AC/DC",
            "level": 0,
            "ids": {"catalog": "C1", "wikipedia": "DC", "mag": 7},
            "ancestors": [{"id": "C0", "wikidata": "", "level": 0}],
        },
    ),
    "institutions": (
        '{"id":"https://example.org/I1","ror":"https://example.org/ror/01ab","display_name":"Université Nord",'
        '"country_code":null,"works_count":0,"ids":{"catalog":"https://example.org/I1","ror":""},'
        '"geo":{"city":"Lille","region":"","latitude":0.0},"x_concepts":[{"id":"C1"}]}',
        {
            "id": "I1",
            "ror": "01ab",
            "display_name": "Université Nord",
            "works_count": 0,
            "ids": {"catalog": "I1", "ror": ""},
            "geo": {"city": "Lille", "latitude": 0.0},
        },
    ),
    "venues": (
        '{"id":"https://example.org/V1","display_name":"Letters","publisher":"",'
        '"ids":{"catalog":"https://example.org/V1","wikidata":"https://example.org/wiki/Q5"},'
        '"works_api_url":"x","created_date":"2020-01-01"}',
        {
            "id": "V1",
            "display_name": "Letters",
            "ids": {"catalog": "V1", "wikidata": "https://example.org/wiki/Q5"},
            "created_date": "2020-01-01",
        },
    ),
    "authors": (
        '{"id":"https://example.org/A1","orcid":"https://example.org/orcid/","display_name":" ",'
        '"cited_by_count":0,"ids":{"catalog":"https://example.org/A1"},"last_known_institution":{"id":42,'
        '"ror":"https://example.org/ror/01ab","country_code":""},"created_date":"2020-01-01"}',
        {
            "id": "A1",
            "display_name": " ",
            "cited_by_count": 0,
            "ids": {"catalog": "A1"},
            "last_known_institution": {"id": "42", "ror": "01ab", "country_code": ""},
        },
    ),
    "works": (
        '{"id":"https://example.org/W1","doi":"https://doi.org/10.5555/a/b","title":"T","display_name":"T",'
        '"is_retracted":false,"ids":{"catalog":"https://example.org/W1","doi":"https://doi.org/10.5555/a/b",'
        '"pmid":"https://example.org/pm/99"},"host_venue":{"id":"https://example.org/V1","issn":["1"],"url":"u"},'
        '"authorships":[{"author":{"id":"https://example.org/A1","orcid":null},"institutions":[{"id":42,'
        '"ror":""}],"raw_affiliation_string":"r"},{"author":{"id":null},"institutions":[]}],'
        '"concepts":[{"id":"https://example.org/C1","wikidata":"https://example.org/wiki/Q1","score":0.0}],'
        '"alternate_host_venues":[{"id":null,"url":"https://example.org/p.pdf"}],'
        '"biblio":{"volume":null,"issue":""},"open_access":{"is_oa":false,"oa_url":null},'
        '"referenced_works":["https://example.org/W3","https://example.org/W2","https://example.org/W3"],'
        '"related_works":["https://example.org/W9"],'
        '"abstract_inverted_index":{"The":[0],"cat":[1,4],"saw":[2],"the":[3]}}',
        {
            "id": "W1",
            "doi": "10.5555/a/b",
            "display_name": "T",
            "is_retracted": False,
            "ids": {"pmid": "99"},
            "host_venue": {"id": "V1"},
            "authorships": [{"author": {"id": "A1"}, "institutions": [{"id": "42"}]}, {}],
            "concepts": [{"id": "C1", "score": 0.0}],
            "alternate_host_venues": [{"url": "https://example.org/p.pdf"}],
            "open_access": {"is_oa": False},
            "referenced_works": ["W3", "W2", "W3"],
            "abstract": "The cat saw the cat",
        },
    ),
}


@pytest.mark.parametrize("entity", sorted(GOLDEN))
def test_golden_record(spark, entity):
    line, expected = GOLDEN[entity]
    lines = spark.createDataFrame(
        [(entity, "x/d/part.gz", 1, line)], "entity string, source_file string, line_no bigint, line string"
    )
    parsed = parse_lines(lines, entity)
    assert parsed.first()["_reason"] is None
    helpers = [c for c in parsed.columns if c.startswith("_")] + ["source_file"]
    cleaned = spec(entity).cleaner(parsed.drop(*helpers))
    text = cleaned.select(F.to_json(F.struct(*cleaned.columns))).first()[0]
    assert json.loads(text) == expected


def test_works_with_null_objects_are_kept(spark):
    # Null host_venue, ids and authorships: the record is kept, NULL propagates.
    line = '{"id": "https://example.org/W2", "host_venue": null, "ids": null, "authorships": null}'
    lines = spark.createDataFrame([("works", "f", 1, line)], "entity string, source_file string, line_no bigint, line string")
    parsed = parse_lines(lines, "works")
    cleaned = spec("works").cleaner(parsed.drop(*[c for c in parsed.columns if c.startswith("_")], "source_file"))
    assert json.loads(cleaned.select(F.to_json(F.struct(*cleaned.columns))).first()[0]) == {"id": "W2"}
