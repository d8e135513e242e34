"""Plan shape: built-in expressions only, narrow cleaners, pushdown."""

from __future__ import annotations

import os

import pytest

from scholarsnap import jobs
from scholarsnap.plans import catalog, search
from scholarsnap.sources.tables import SnapshotTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["clean_concepts", "clean_institutions", "clean_venues", "clean_authors", "clean_works", "clean_authorships",
     "clean_nested_arrays", "drop_fields", "prune_empty", "short_id_job", "rebuild_abstract_job"],
)
def test_cleaners_do_not_shuffle(spark, sf0001, name):
    assert "Exchange" not in plan(getattr(jobs, name)(spark, sf0001))


def test_scan_reads_only_the_columns_it_needs(spark, sf0001):
    text = plan(jobs.short_id_job(spark, sf0001))
    assert "ReadSchema: struct<id:string,host_venue:struct<id:string>>" in text


def test_lookup_filters_reach_the_parquet_scan(spark, sf0001, scratch):
    t = SnapshotTables(spark, sf0001)
    path = os.path.join(scratch, "works_searchable")
    catalog.searchable_works(catalog.loaded(t, "works")).write.parquet(path)
    table = spark.read.parquet(path)
    text = plan(search.lookup_exact(table, "doi", ["10.5555/x"]))
    assert "PushedFilters: [IsNotNull(doi), EqualTo(doi,10.5555/x)]" in text
    ranged = plan(search.filter_ranges(table, {"publication_year": (2000, 2010)}))
    assert "GreaterThanOrEqual(publication_year,2000)" in ranged
