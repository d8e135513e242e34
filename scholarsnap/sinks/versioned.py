"""Versioned entity tables on plain Parquet, merged bucket by bucket.

An entity lives in ``<root>/<entity>_<version>``. Its rows are dealt to buckets
by a hash of their ID; a bucket is a folder of files. Each write puts new
folders below ``data/<generation>`` and then appends a row to the commit log
``commits`` that lists the folders of all buckets; readers take those of the newest
generation. Files are never changed, so a table can be read while it is written,
a write that dies before its commit leaves the table as it was, and other
versions are never touched.

A merge writes only the buckets that hold an ID of the batch; all others keep
their files. Existing rows stay where they are: a bucket's rows are compared
with the batch's IDs for it, which are broadcast, for as many buckets at a time
as fit a broadcast. Writes to one version must follow each other.

Every row is stored with a fingerprint of its content, so versions are compared
without reading records. Bloom filters on the lookup columns let an equality
filter skip row groups without the value.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scholarsnap.functions.fingerprint import content_hash
from scholarsnap.operators.dedup import one_row_per_id
from scholarsnap.operators.joins import DEFAULT_BROADCAST_ROWS, checked_broadcast
from scholarsnap.session import written

COMMIT_DDL = (
    "generation string, committed_at timestamp_ntz, schema string, buckets int, "
    "folders array<struct<bucket:int,path:string,rows:bigint>>"
)
# Rows that a bucket is meant to hold, and the most buckets of a table.
BUCKET_ROWS = 100_000
MAX_BUCKETS = 4096
# A table whose buckets hold this many times more is dealt anew.
MAX_GROWTH = 8
# Where a record came from says nothing about its content.
PROVENANCE = ("updated_date", "source_file")
LOOKUP_COLUMNS = ("id", "doi")
FINGERPRINT = "_fingerprint"
BUCKET = "_bucket"


def path_missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "Path does not exist" in text


def new_generation() -> str:
    """A generation name that sorts by creation time."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def bucket_of(key: Column | str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


@dataclass
class Snapshot:
    """What a generation consists of: its columns and, for each bucket that
    holds rows, the folder below the root and the number of rows."""

    generation: str
    schema: StructType
    buckets: int
    folders: dict[int, tuple[str, int]]

    @property
    def rows(self) -> int:
        return sum(rows for _, rows in self.folders.values())


class VersionedTable:
    """One entity at one version."""

    def __init__(self, spark: SparkSession, root: str, entity: str, version: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.entity = entity
        self.version = version

    @property
    def name(self) -> str:
        return f"{self.entity}_{self.version}"

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def commits_path(self) -> str:
        return f"{self.path}/commits"

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_DDL).parquet(self.commits_path)
        except Exception as exc:
            if path_missing(exc):
                return None
            raise

    def current_generation(self) -> str | None:
        snapshot = self.snapshot()
        return None if snapshot is None else snapshot.generation

    def exists(self) -> bool:
        return self.current_generation() is not None

    def snapshot(self) -> Snapshot | None:
        """The newest committed generation."""
        log = self.commits()
        newest = log and log.agg(F.max_by(F.struct("*"), "generation").alias("c")).first()["c"]
        if newest is None:
            return None
        folders = {f["bucket"]: (f["path"], f["rows"]) for f in newest["folders"]}
        return Snapshot(newest["generation"], StructType.fromJson(json.loads(newest["schema"])), newest["buckets"], folders)

    def _stored(self, snapshot: Snapshot, buckets: Iterable[int]) -> DataFrame:
        """Rows of some buckets with their fingerprints."""
        paths = [f"{self.root}/{snapshot.folders[b][0]}" for b in sorted(buckets) if b in snapshot.folders]
        schema = StructType([*snapshot.schema, *StructType.fromDDL(f"{FINGERPRINT} struct<h1:bigint,h2:bigint>")])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self) -> DataFrame | None:
        """The newest committed rows, or None if nothing was written."""
        snapshot = self.snapshot()
        return None if snapshot is None else self._stored(snapshot, snapshot.folders).drop(FINGERPRINT)

    def lookup(self, ids: Sequence[str], key: str = "id") -> DataFrame:
        """Rows with one of ``ids``, read from the buckets that may hold them."""
        snapshot = self.snapshot()
        if snapshot is None:
            raise ValueError(f"nothing was written to {self.path}")
        wanted = self.spark.createDataFrame([(i,) for i in ids], "id string").select(bucket_of("id", snapshot.buckets))
        rows = self._stored(snapshot, {row[0] for row in wanted.collect()})
        return rows.where(F.col(key).isin(list(ids))).drop(FINGERPRINT)

    def start_from(self, other: VersionedTable) -> None:
        """Let this version begin with the rows of another one of the same
        root. No file is copied: both name the same ones until a merge."""
        snapshot = other.snapshot()
        if snapshot is None or other.root != self.root or self.exists():
            raise ValueError(f"{self.path} can't start from {other.path}")
        self._commit(new_generation(), snapshot.schema, snapshot.buckets, snapshot.folders)

    def write(
        self,
        df: DataFrame,
        *,
        merge: bool = True,
        key: str = "id",
        unique: bool = False,
        about_rows: int | None = None,
        withdraw: DataFrame | None = None,
    ) -> str:
        """Write ``df`` and commit it as a new generation, whose name is
        returned.

        With ``merge``, ``df`` is reduced to one row per ``key`` and each of its
        records replaces the present record of its key whole; without, the table
        holds ``df`` alone. Say so if ``df`` is ``unique`` by key already.
        ``about_rows`` is its size if it is known; it only decides the number of
        buckets. Present records whose key is in ``withdraw`` go, whether or not
        ``df`` has one in their place."""
        present = self.snapshot() if merge else None
        rows = one_row_per_id(df, key) if merge and not unique else df
        rows = rows.withColumn(FINGERPRINT, content_hash(rows, PROVENANCE))
        generation = new_generation()
        if present is None:
            count = df.count() if about_rows is None else about_rows
            return self._deal(generation, rows, key, count, df.schema)

        schema = StructType([*present.schema, *(f for f in df.schema if f.name not in present.schema.names)])
        batch = written(rows.withColumn(BUCKET, bucket_of(key, present.buckets)), f"batch-{self.name}")
        replaced = batch.select(key, BUCKET)
        if withdraw is not None:
            withdraw = withdraw.select(key, bucket_of(key, present.buckets).alias(BUCKET))
            replaced = written(replaced.unionByName(withdraw).distinct(), f"replaced-{self.name}")
        sizes = {row[BUCKET]: row["count"] for row in replaced.groupBy(BUCKET).count().collect()}
        total = present.rows + sum(sizes.values())
        if present.buckets < MAX_BUCKETS and total > MAX_GROWTH * BUCKET_ROWS * present.buckets:
            kept = self._kept(present, present.folders, replaced, total - present.rows, key)
            merged = kept.unionByName(batch.drop(BUCKET), allowMissingColumns=True)
            return self._deal(generation, merged, key, total, schema)
        for buckets in _together(sizes, DEFAULT_BROADCAST_ROWS):
            some, going = (rows.where(F.col(BUCKET).isin(buckets)) for rows in (batch, replaced))
            kept = self._kept(present, buckets, going, sum(sizes[b] for b in buckets), key)
            kept = kept.withColumn(BUCKET, bucket_of(key, present.buckets))
            self._put(generation, kept.unionByName(_dealt(some), allowMissingColumns=True), key)
        folders = {b: folder for b, folder in present.folders.items() if b not in sizes}
        self._commit(generation, schema, present.buckets, folders | (self._folders(generation) if sizes else {}))
        return generation

    def _kept(self, present: Snapshot, buckets: Iterable[int], replaced: DataFrame, rows: int, key: str) -> DataFrame:
        """Stored rows of ``buckets`` whose key isn't among the ``replaced``."""
        return self._stored(present, buckets).join(checked_broadcast(replaced.select(key), rows=rows), key, "left_anti")

    def _deal(self, generation: str, rows: DataFrame, key: str, count: int, schema: StructType) -> str:
        """Write all rows to new buckets."""
        buckets = min(MAX_BUCKETS, max(1, count // BUCKET_ROWS))
        rows = rows.withColumn(BUCKET, bucket_of(key, buckets))
        self._put(generation, _dealt(rows) if buckets > 1 else rows, key)
        self._commit(generation, schema, buckets, self._folders(generation))
        return generation

    def _put(self, generation: str, rows: DataFrame, key: str) -> None:
        writer = rows.sortWithinPartitions(BUCKET, key).write.mode("append").partitionBy(BUCKET)
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
        for column in LOOKUP_COLUMNS:
            if column in rows.columns:
                writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer.parquet(f"{self.path}/data/{generation}")

    def _folders(self, generation: str) -> dict[int, tuple[str, int]]:
        """Buckets that ``generation`` wrote."""
        found = self.spark.read.schema(f"{BUCKET} int").parquet(f"{self.path}/data/{generation}")
        below = f"{self.name}/data/{generation}/{BUCKET}="
        return {row[BUCKET]: (f"{below}{row[BUCKET]}", row["count"]) for row in found.groupBy(BUCKET).count().collect()}

    def _commit(self, generation: str, schema: StructType, buckets: int, folders: dict[int, tuple[str, int]]) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        live = [(bucket, *folder) for bucket, folder in sorted(folders.items())]
        rows = [(generation, now, schema.json(), buckets, live)]
        self.spark.createDataFrame(rows, COMMIT_DDL).coalesce(1).write.mode("append").parquet(self.commits_path)


def _dealt(rows: DataFrame) -> DataFrame:
    """Rows of a bucket together, in tasks of an even size."""
    return rows.hint("rebalance", F.col(BUCKET))


def _together(sizes: dict[int, int], limit: int) -> Iterator[list[int]]:
    """Buckets in groups of at most ``limit`` rows, or of one bucket."""
    group, total = [], 0
    for bucket, rows in sorted(sizes.items()):
        if group and total + rows > limit:
            yield group
            group, total = [], 0
        group.append(bucket)
        total += rows
    if group:
        yield group


def diff_versions(old: VersionedTable, new: VersionedTable, key: str = "id") -> DataFrame:
    """``(key, status)`` of every ID of two versions: 'added', 'removed',
    'changed' or 'unchanged'; where a record came from doesn't count.

    Reads IDs and stored fingerprints only. IDs in files that both versions name
    are unchanged and aren't compared."""
    before, after = old.snapshot(), new.snapshot()
    if before is None or after is None:
        raise ValueError("both versions must have been written")
    shared = {b for b, (path, _) in before.folders.items() if after.folders.get(b, ("", 0))[0] == path}
    same = old._stored(before, shared).select(key, F.lit("unchanged").alias("status"))
    o = old._stored(before, before.folders.keys() - shared).select(key, F.col(FINGERPRINT).alias("o"))
    n = new._stored(after, after.folders.keys() - shared).select(key, F.col(FINGERPRINT).alias("n"))
    status = (
        F.when(F.col("o").isNull(), "added")
        .when(F.col("n").isNull(), "removed")
        .when(F.col("o") == F.col("n"), "unchanged")
        .otherwise("changed")
    )
    return same.unionByName(o.join(n, key, "full_outer").select(key, status.alias("status")))


def write_versioned(
    spark: SparkSession, df: DataFrame, root: str, entity: str, version: str, *, merge: bool = True
) -> DataFrame:
    """Write a cleaned entity to ``<root>/<entity>_<version>`` (created if
    absent, other versions untouched) and return the table read back."""
    table = VersionedTable(spark, root, entity, version)
    table.write(df, merge=merge)
    return table.read()
