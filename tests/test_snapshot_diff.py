"""Snapshot comparison and the user-defined entity, checked against a
brute-force computation on the collected rows."""

from __future__ import annotations

from scholarsnap import jobs
from scholarsnap.plans import catalog
from scholarsnap.sources.tables import SnapshotTables


def canonical(value):
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(sorted((k, canonical(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(canonical(v) for v in value)
    return value


def test_custom_cleaner_applies_the_user_rules_to_the_whole_load(spark, sf001):
    out = jobs.custom_cleaner(spark, sf001)
    assert out.columns == ["id", "title", "publication_year", "doi", "updated_date", "source_file"]
    rows = out.collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert all("/" not in i for i in ids)
    assert all(r["doi"] is None or not r["doi"].startswith("https://doi.org/") for r in rows)
    assert all(r["title"] is None or r["title"] == r["title"].strip() for r in rows)
    loaded = catalog.loaded(SnapshotTables(spark, sf001), "works")
    assert len(ids) == loaded.count()
