"""Merged-ID rows and per-entity merged sets.

A merged ID names a record that the catalogue folded into another one; the
record is dropped from loads. Rows come from gzipped CSV files with a
header, one flat directory per entity: ``<root>/merged_ids/<entity>/*.gz``.
Only the ``id`` column is used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarsnap.functions.ids import short_key

# Entities that have merged IDs; concepts have none.
MERGED_ENTITIES = ("works", "authors", "institutions", "venues")


def read_merged_csv(spark: SparkSession, root: str, entities: Iterable[str] = MERGED_ENTITIES) -> DataFrame:
    """Read merged-ID CSV files of the given entities as ``(entity,
    source_file, id)``. The ``id`` column is found by its header name. A
    missing entity directory gives no rows instead of failing."""
    root = root.rstrip("/")
    frames = []
    for entity in entities:
        target = f"{root}/merged_ids/{entity}"
        try:
            df = (
                spark.read.option("header", True)
                .option("enforceSchema", False)
                .option("pathGlobFilter", "*.gz")
                .csv(target)
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                continue
            raise
        rel = F.concat(F.lit(f"merged_ids/{entity}/"), F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))
        frames.append(df.select(F.lit(entity).alias("entity"), rel.alias("source_file"), F.col("id")))
    if not frames:
        return spark.createDataFrame([], "entity string, source_file string, id string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merged_entity() -> Column:
    """Entity of a merged-ID row: the directory after ``merged_ids/`` in its
    file path, else its ``entity`` column."""
    directory = F.regexp_extract("source_file", r"^merged_ids/([^/]+)/", 1)
    return F.when(directory != "", directory).otherwise(F.col("entity"))


def scan_merged_ids(merged_rows: DataFrame) -> DataFrame:
    """Merged-ID rows as ``(entity, id)``: the entity from the directory after
    ``merged_ids/`` in the file path, the id as written (no trimming)."""
    return merged_rows.select(merged_entity().alias("entity"), F.col("id"))


def merged_id_sets(merged_rows: DataFrame) -> DataFrame:
    """Distinct merged IDs per entity, in the form compared with record IDs
    (white space stripped, text after the last '/'), with the number of files
    that hold each. Concepts never appear."""
    scanned = merged_rows.select(merged_entity().alias("entity"), "source_file", short_key(F.col("id")).alias("id"))
    return (
        scanned.where(F.col("entity").isin(list(MERGED_ENTITIES)))
        .where(F.col("id").isNotNull())
        .groupBy("entity", "id")
        .agg(F.countDistinct("source_file").alias("n_files"))
    )
