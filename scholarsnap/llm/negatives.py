"""Hard negatives: vectors of other labels that are nearly as similar to an
anchor as one of its own label.

Similarity is the inner product of whole numbers. The vectors lie in chunks that
a task can hold, by label; the anchors pass through the chunks in tiles, each
tile multiplied with tiles of candidates by Strassen's method. Of every tile
product only the best scores of each anchor are kept: a heap for its positives,
then one for each window below a positive. Heaps of different chunks merge into
the best of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .vectors import finite, matrix, numbered, whole_numbers

# Side from which a tile is multiplied as it is.
SMALLEST_TILE = 32
ANCHOR_TILE = 512
CANDIDATE_TILE = 4096
# Vectors of a chunk: at most what a task holds, at least what is worth a task.
LARGEST_CHUNK = 1 << 19
SMALLEST_CHUNK = 1 << 13
_NONE = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of whole numbers by Strassen's method: seven products of
    quarters instead of eight, odd sides padded with zeros. Small tiles are
    multiplied as doubles where these hold every sum exactly."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= SMALLEST_TILE:
        largest = inner * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if largest < 1 << 53 else a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1, p2, p3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    p4, p5 = product(a22, b21 - b11), product(a11 + a12, b22)
    p6, p7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


@dataclass
class Rows:
    """Keys, labels and vectors of some rows."""

    keys: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, part: slice | np.ndarray) -> Rows:
        return Rows(self.keys[part], self.labels[part], self.vectors[part])


class Heaps:
    """The first ``depth`` of what is offered to each slot: higher scores
    first, of equal ones the smaller key."""

    def __init__(self, slots: int, depth: int):
        self.depth = depth
        self.slots, self.scores, self.keys = (np.zeros(0, np.int64) for _ in range(3))
        self.last_score = np.full(slots, _NONE)  # of a full slot
        self.last_key = np.zeros(slots, np.int64)

    def admits(self, slots: np.ndarray, scores: np.ndarray, keys: np.ndarray) -> np.ndarray:
        last = self.last_score[slots]
        return (scores > last) | (scores == last) & (keys < self.last_key[slots])

    def offer(self, slots: np.ndarray, scores: np.ndarray, keys: np.ndarray) -> None:
        slots, scores, keys = (np.concatenate(pair) for pair in ((self.slots, slots), (self.scores, scores), (self.keys, keys)))
        order = np.lexsort((keys, -scores, slots))
        slots = slots[order]
        place = np.arange(len(slots)) - np.searchsorted(slots, slots)
        first = order[place < self.depth]
        self.slots, self.scores, self.keys = slots[place < self.depth], scores[order][place < self.depth], keys[first]
        full = order[place == self.depth - 1]
        self.last_score[slots[place == self.depth - 1]] = scores[full]
        self.last_key[slots[place == self.depth - 1]] = keys[full]


def best_in_windows(
    anchors: Rows, low: np.ndarray, high: np.ndarray, candidates: Rows, depth: int, same_label: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, key, score)`` of the candidates that are among the first
    ``depth`` of a window. ``low`` and ``high`` bound each anchor's windows, a
    column each. Candidates have the anchor's label and another key, or another
    label."""
    windows = low.shape[1]
    heaps = Heaps(low.size, depth)
    # Places in the order of the keys also tell apart rows with equal keys.
    by_key = np.argsort(candidates.keys, kind="stable")
    places = np.empty_like(by_key)
    places[by_key] = np.arange(len(by_key))
    # Small tiles first, as they tell which scores of the next ones matter.
    first, size = 0, SMALLEST_TILE
    while first < len(candidates.keys):
        tile, tile_places = candidates[first : first + size], places[first : first + size]
        first, size = first + size, min(2 * size, CANDIDATE_TILE)
        if same_label and not np.isin(tile.labels, anchors.labels).any():
            continue
        scores = product(anchors.vectors, tile.vectors.T.astype(np.int64))
        floor = np.maximum(low, heaps.last_score.reshape(low.shape)).min(1, keepdims=True)
        matching = (anchors.labels[:, None] == tile.labels) == same_label
        row, column = np.nonzero(matching & (scores >= floor) & (scores <= high.max(1, keepdims=True)))
        if same_label:
            other = anchors.keys[row] != tile.keys[column]
            row, column = row[other], column[other]
        score, place = scores[row, column], tile_places[column]
        for window in range(windows):
            slot = row * windows + window
            fits = (score >= low[row, window]) & (score <= high[row, window])
            fits &= heaps.admits(slot, score, place)
            if fits.any():
                heaps.offer(slot[fits], score[fits], place[fits])
    # A candidate may be in several windows.
    found = np.unique(np.column_stack([heaps.slots // windows, heaps.keys, heaps.scores]), axis=0)
    return found[:, 0], candidates.keys[by_key[found[:, 1]]], found[:, 2]


def _through_chunks(candidates: DataFrame, anchors: DataFrame, chunks: int, width: int, depth: int, same_label: bool) -> DataFrame:
    """``(anchor, key, score)`` of each chunk's best candidates. ``anchors``
    names the ``chunk`` that a row visits and has its windows' bounds in ``low``
    and ``high``."""
    columns = ["chunk", "key", "label", "vector", "low", "high"]
    none = F.lit(None).cast("array<long>")
    rows = candidates.select("chunk", "key", "label", "vector", none.alias("low"), none.alias("high"))
    rows = rows.unionByName(anchors.select(columns)).repartitionById(chunks, "chunk")
    rows = rows.sortWithinPartitions("chunk", F.col("low").isNotNull(), "label", "key")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = None, []
        for batch in batches:
            for part in _runs(batch):
                if part["chunk"][0].as_py() != chunk:
                    chunk, held = part["chunk"][0].as_py(), []
                numbers = [part[name].to_numpy(zero_copy_only=False) for name in ("key", "label")]
                rows = Rows(*numbers, matrix(part["vector"], width))
                if not part["low"][0].is_valid:
                    held.append(rows)
                    continue
                if len(held) > 1:
                    held = [Rows(*(np.concatenate([getattr(r, name) for r in held]) for name in ("keys", "labels", "vectors")))]
                low, high = (part[name].flatten().to_numpy().reshape(len(part), -1) for name in ("low", "high"))
                for first in range(0, len(part) if held else 0, ANCHOR_TILE):
                    tile = slice(first, first + ANCHOR_TILE)
                    some = Rows(rows.keys[tile], rows.labels[tile], rows.vectors[tile].astype(np.int64))
                    anchor, key, score = best_in_windows(some, low[tile], high[tile], held[0], depth, same_label)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (some.keys[anchor], key, score)], ["anchor", "key", "score"])

    return rows.mapInArrow(search, "anchor long, key long, score long")


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that are of one chunk, and either candidates or
    anchors."""
    kind = batch["chunk"].to_numpy() * 2 + batch["low"].is_valid().to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(batch)]
    for begin, end in zip(cuts[:-1], cuts[1:]):
        if begin < end:
            yield batch.slice(begin, end - begin)


def _first(rows: DataFrame, group: list[str], depth: int) -> DataFrame:
    """The first ``depth`` rows of a group by score, then key, with ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "key")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= depth)


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    *,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    margin: tuple[int, int] = (80, 100),
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``: for each anchor and each of its first ``positives`` other
    rows of its label, the first ``negatives`` rows of another label whose score
    is from ``margin[0]`` to ``margin[1]`` percent of the positive's.

    Components count as ``floor(scale * x)``, missing ones of a shorter vector
    as zero. Higher scores come first, then smaller keys. Rows without a key,
    label or vector and those with a null, infinite or NaN component take no
    part. Rows with equal keys are no positives of each other, and one of them
    stands for all as an anchor."""
    kept = df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite(F.col(vector)))
    numbers = whole_numbers(F.col(vector), scale)
    kept = kept.select(
        F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), numbers.alias("vector"), is_anchor.alias("anchor")
    )
    kept = numbered(kept, "row")
    count, width = kept.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    missing = F.array_repeat(F.lit(0), F.lit(width) - F.size("vector"))
    kept = kept.withColumn("vector", F.when(F.size("vector") == width, F.col("vector")).otherwise(F.concat("vector", missing)))

    workers = df.sparkSession.sparkContext.defaultParallelism
    chunks = max(1, -(-count // LARGEST_CHUNK), min(workers, count // SMALLEST_CHUNK))
    placed = kept.repartitionByRange(chunks, "label", "key", "row").withColumn("chunk", F.spark_partition_id())
    placed = stored(placed.drop("row"), "vector-chunks")
    chunks = (placed.agg(F.max("chunk")).first()[0] or 0) + 1

    anchors = placed.where("anchor").groupBy("key").agg(F.min(F.struct("label", "vector")).alias("row")).select("key", "row.*")
    anchors = stored(anchors, "anchors")
    everything = [F.array(F.lit(bound).cast("long")).alias(name) for name, bound in (("low", _NONE + 1), ("high", -_NONE - 1))]
    places = placed.select("label", "chunk").distinct()
    visits = anchors.join(places, "label").select("*", *everything)
    best = _through_chunks(placed, visits, chunks, width, positives, True)
    best = stored(_first(best, ["anchor"], positives), "positives")

    # What a percentage of a positive score allows, in whole numbers.
    least = F.ceil(F.col("score") * margin[0] / F.lit(100).cast("decimal(10,0)")).cast("long")
    most = F.floor(F.col("score") * margin[1] / F.lit(100).cast("decimal(10,0)")).cast("long")
    windows = best.select(F.col("anchor").alias("key"), F.struct("rank", least.alias("low"), most.alias("high")).alias("w"))
    windows = windows.groupBy("key").agg(F.array_sort(F.collect_list("w")).alias("w"))
    spare = F.struct(F.lit(0).alias("rank"), F.lit(1).cast("long").alias("low"), F.lit(0).cast("long").alias("high"))
    windows = windows.withColumn("w", F.concat("w", F.array_repeat(spare, F.lit(positives) - F.size("w"))))
    windows = windows.select("key", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    visits = anchors.join(windows, "key").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    found = _through_chunks(placed, visits, chunks, width, negatives, False)

    pairs = best.select("anchor", F.col("key").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place"), least.alias("low"), most.alias("high"))
    pairs = pairs.join(found, "anchor").where(F.col("score").between(F.col("low"), F.col("high")))
    return _first(pairs, ["anchor", "place"], negatives).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
