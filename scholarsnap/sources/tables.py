"""Access to a snapshot delivered as Parquet tables.

A snapshot folder holds one Parquet table per name: the five entity
tables (parsed records, each with its ``source_file``), ``late_authors`` (further author records), ``raw_lines`` (the
newest drop, unparsed), ``merged_ids``, ``snapshot_files`` (the file listing)
and ``load_ledger`` (files finished by earlier loads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "works",
    "authors",
    "late_authors",
    "institutions",
    "venues",
    "concepts",
    "merged_ids",
    "raw_lines",
    "snapshot_files",
    "load_ledger",
)


class SnapshotTables:
    """Lazy readers for the tables of one snapshot folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)


def snapshot(spark: SparkSession, root: str) -> SnapshotTables:
    return SnapshotTables(spark, root)
