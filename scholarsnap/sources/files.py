"""Snapshot file listings.

A snapshot tree is ``<root>/<entity>/<directory>/<name>.gz``. Only ``.gz``
files exactly one directory below an entity directory are data archives;
loose files, deeper files, manifests and other suffixes are ignored. The
directory name is kept as text, never parsed.

A listing is a DataFrame ``(path, entity, size, modified)`` with paths
relative to the root. It comes either from a storage listing
(``list_snapshot_tree``) or from a table that recorded one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarsnap.plans.entities import ENTITIES

# <entity>/<directory>/<name>.gz, with exactly three parts.
ARCHIVE_PATTERN = r"^([^/]+)/([^/]+)/([^/]+\.gz)$"


def list_snapshot_tree(spark: SparkSession, root: str) -> DataFrame:
    """List every file below ``root`` with its size and modification time.

    Uses the binary-file source for the listing only: ``content`` is never
    selected, so no file is read. Spark skips names starting with '_' or '.'.
    """
    root = root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    rel = F.regexp_extract(F.col("path"), r"^.*?" + _escape_root(root) + r"/(.*)$", 1)
    return files.select(
        rel.alias("path"),
        F.split(rel, "/").getItem(0).alias("entity"),
        F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
    )


def _escape_root(root: str) -> str:
    import re

    bare = root.split("://", 1)[-1].lstrip("/")
    return re.escape(bare)


def data_archives(listing: DataFrame, entities: Iterable[str] = ENTITIES) -> DataFrame:
    """Data archives of the listed entities: ``(entity, directory, path, size,
    modified)``. The merged-ID tree is not an entity and is never listed."""
    entities = list(entities)
    ent = F.regexp_extract("path", ARCHIVE_PATTERN, 1)
    return (
        listing.where(F.col("path").rlike(ARCHIVE_PATTERN))
        .where(ent.isin(entities))
        .select(
            ent.alias("entity"),
            F.regexp_extract("path", ARCHIVE_PATTERN, 2).alias("directory"),
            "path",
            "size",
            F.col("modified").cast("timestamp_ntz").alias("modified"),
        )
    )
