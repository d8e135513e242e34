"""Clusters of vectors around centroids, exact in whole numbers.

Vectors are laid out once along a Hilbert curve, which keeps near ones
together, in small blocks. A block's zone map is the box that holds its vectors:
the least and largest value of each component. In every round the nearest and
farthest distance from the box to each centroid tell which centroids can be the
nearest of any of its vectors; only those are compared, all vectors of a task at
once. Tasks return sums by centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from .storage import stored
from .vectors import finite, matrix, numbered, whole_numbers

BLOCK_VECTORS = 32
# Blocks that are compared at once.
BLOCKS_AT_ONCE = 256
CURVE_BITS = 2  # of each component
_BLOCKS = "keys array<{key}>, vectors array<int>, least array<int>, largest array<int>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells on a Hilbert curve, as bytes that sort like them.
    ``cells`` holds a row for each cell, numbers of ``bits`` bits."""
    axes = cells.T.astype(np.uint8 if bits <= 8 else np.uint32)
    # Turn the axes of every subcube, from the largest, as the curve enters it.
    for level in range(bits - 1, 0, -1):
        below = axes.dtype.type((1 << level) - 1)
        for axis in axes:
            flip = (axis >> level & 1).astype(bool)
            swap = np.where(flip, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(flip, below, swap)
            axis ^= swap
    np.bitwise_xor.accumulate(axes, axis=0, out=axes)
    turned = np.zeros_like(axes[-1])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1, axes.dtype.type((1 << level) - 1), 0)
    axes ^= turned
    levels = [axes >> level & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(levels).astype(np.uint8), axis=0).T


@dataclass
class Cluster:
    """A centroid, how many vectors it has and the sum of their squared
    distances."""

    centroid: np.ndarray
    size: int = 0
    inertia: int = 0

    def sha256(self) -> str:
        """Of the centroid's components as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.centroid.tolist())).encode()).hexdigest()


def first_centroids(vectors: DataFrame, key: str, k: int, seed: int) -> np.ndarray:
    """The vectors whose keys have the smallest SHA-256 together with the
    seed. Vectors of equal keys follow by their components, a null key is last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    rows = vectors.select("_vector", order.alias("_order")).orderBy(F.col("_order").asc_nulls_last(), "_vector").limit(k)
    return np.array([row["_vector"] for row in rows.collect()], np.int64)


def zone_blocks(vectors: DataFrame, key: str, centroids: np.ndarray) -> DataFrame:
    """``vectors`` in blocks along the curve. The grid lies around the mean of
    the first centroids, as wide as they spread."""
    middle, spread = centroids.mean(), centroids.std() + 1
    edges = middle + spread * np.linspace(-1, 1, (1 << CURVE_BITS) - 1)
    width = centroids.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.searchsorted(edges, matrix(batch["_vector"], width))
            places = [row.tobytes() for row in hilbert_keys(cells, CURVE_BITS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.binary())], [*batch.schema.names, "_place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch["_vector"], width)
            starts = np.arange(0, len(values), BLOCK_VECTORS)
            offsets = np.append(starts, len(values)).astype(np.int32)
            boxes = [extreme.reduceat(values, starts, axis=0).ravel() for extreme in (np.minimum, np.maximum)]
            of_blocks = pa.array(np.arange(len(starts) + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array(offsets), batch["_key"]),
                    pa.ListArray.from_arrays(pa.array(offsets * width), pa.array(values.ravel())),
                    *(pa.ListArray.from_arrays(of_blocks, pa.array(box)) for box in boxes),
                ],
                ["keys", "vectors", "least", "largest"],
            )

    rows = numbered(vectors.select(F.col(key).alias("_key"), "_vector"), "_row")
    rows = rows.mapInArrow(place, StructType([*rows.schema, StructField("_place", BinaryType())]))
    # Any number of equal vectors can be split, as their rows differ.
    rows = rows.repartitionByRange("_place", "_row").sortWithinPartitions("_place", "_row").select("_key", "_vector")
    return stored(rows.mapInArrow(cut, _BLOCKS.format(key=rows.schema["_key"].dataType.simpleString())), "vector-blocks")


def possible(least: np.ndarray, largest: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each box and centroid, whether it can be the nearest one of a
    vector in the box."""
    below, above = least[:, None] - centroids, centroids - largest[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    farthest = (np.minimum(below, above) ** 2).sum(2)
    return nearest <= farthest.min(1, keepdims=True)


def assigned(blocks: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, vectors, nearest centroids and squared distances, some blocks at
    a time. Of equally near centroids the first one counts."""
    for first in range(0, len(blocks), BLOCKS_AT_ONCE):
        some = blocks.slice(first, BLOCKS_AT_ONCE)
        least, largest = (matrix(some[name], centroids.shape[1]).astype(np.int64) for name in ("least", "largest"))
        sizes = some["keys"].value_lengths().to_numpy()
        vectors = some["vectors"].flatten().to_numpy().reshape(-1, centroids.shape[1]).astype(np.int64)
        candidates = np.repeat(possible(least, largest, centroids), sizes, axis=0)
        nearest, distance = np.zeros(len(vectors), np.int32), np.full(len(vectors), np.iinfo(np.int64).max)
        for number, centroid in enumerate(centroids):
            rows = np.flatnonzero(candidates[:, number])
            found = ((vectors[rows] - centroid) ** 2).sum(1)
            nearer = found < distance[rows]
            nearest[rows[nearer]], distance[rows[nearer]] = number, found[nearer]
        yield some["keys"].flatten(), vectors, nearest, distance


def _sums(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes, inertias and component sums of the centroids' vectors."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 2), np.int64)
        for batch in batches:
            for _, vectors, nearest, distance in assigned(batch, centroids):
                rows = np.column_stack([np.ones_like(distance), distance, vectors])
                for cluster in np.unique(nearest):
                    total[cluster] += rows[nearest == cluster].sum(0)
        clusters, places = np.nonzero(total)
        columns = [clusters.astype(np.int32), places.astype(np.int32), total[clusters, places]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "total"])

    parts = blocks.mapInArrow(add, "cluster int, place int, total long").groupBy("cluster", "place")
    total = np.zeros((k, width + 2), np.int64)
    for row in parts.agg(F.sum("total").alias("total")).collect():
        total[row["cluster"], row["place"]] = row["total"]
    return total[:, 0], total[:, 1], total[:, 2:]


def cluster_vectors(
    df: DataFrame, key: str, vector: str, *, width: int = 64, scale: int = 1024, k: int = 8, rounds: int = 10, seed: int = 3
) -> tuple[DataFrame, list[Cluster]]:
    """``(key, cluster, distance)`` of every vector, and the clusters.

    Vectors of another length than ``width``, null ones and those with a null,
    infinite or NaN component are left out. Components count as whole numbers,
    ``floor(scale * x)``; distances are squared. There are ``k`` centroids, or as
    many as vectors if these are fewer. After each round a centroid becomes the
    mean of its vectors, rounded down; one without vectors stays. Rows with
    equal or null keys count one by one."""
    kept = df.where((F.size(vector) == width) & finite(F.col(vector)))
    kept = kept.select(F.col(key), whole_numbers(F.col(vector), scale).alias("_vector"))
    centroids = first_centroids(kept, key, k, seed).reshape(-1, width)
    key_type = df.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, cluster int, distance long"
    if not len(centroids):
        return df.sparkSession.createDataFrame([], schema), []
    blocks = zone_blocks(kept, key, centroids)
    for _ in range(rounds):
        sizes, _, sums = _sums(blocks, centroids)
        centroids = np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids)
    sizes, inertias, _ = _sums(blocks, centroids)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, _, nearest, distance in assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([keys, pa.array(nearest), pa.array(distance)], [key, "cluster", "distance"])

    return blocks.mapInArrow(rows, schema), [Cluster(c, int(n), int(i)) for c, n, i in zip(centroids, sizes, inertias)]
