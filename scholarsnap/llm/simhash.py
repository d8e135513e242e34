"""Near duplicates by SimHash.

A fingerprint becomes the vector of its bit counts over two-bit segments. The
Manhattan distance of two such vectors is never above the number of differing
bits, so a range join on the vectors finds every pair. The vector is cut into
bands; with ``d`` as the largest distance and ``d + 3`` bands, two vectors in
range agree on three bands at least. Each choice of three bands is a grid, the
counts in them name the cell, and fingerprints that share a cell are compared
bit by bit.

Within a cell only links that join new fingerprints are kept. That is enough
for the groups, and a cell full of alike texts doesn't give all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .marks import row_hashes, without_rows
from .storage import stored

SEED = 42
SEGMENTS = 32
SHARED_BANDS = 3
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of one text: a bit is set if more than half of the
    shingles' hashes have it. A text without words has 0."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle_words, len(words))
    ranges = zip(starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in ranges], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int32) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of a text column as a long; null counts as empty."""

    @F.arrow_udf("long")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            raw = pc.fill_null(texts, "").cast(pa.binary())
            yield pa.array(np.array([simhash(t.as_py(), shingle_words) for t in raw], np.uint64).view(np.int64))

    return of_texts(text)


def _cells(max_distance: int) -> Column:
    """The grid cells of the column ``fingerprint``, one for each choice of
    bands. Bits that differ lie in the other bands, so a cell is divided by the
    bits of its own: even in a crowded one few fingerprints are compared."""
    low, high = (F.shiftrightunsigned("fingerprint", k).bitwiseAND(F.lit(0x5555555555555555)) for k in (0, 1))
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    bands = np.array_split(np.arange(SEGMENTS), max_distance + SHARED_BANDS)
    cells = []
    for number, chosen in enumerate(combinations(bands, SHARED_BANDS)):
        mask = sum(3 << 2 * int(segment) for segment in np.concatenate(chosen))
        signed = mask - (1 << 64) if mask >> 63 else mask
        own = F.col("fingerprint").bitwiseAND(F.lit(signed))
        cells.append(F.xxhash64(counts.bitwiseAND(F.lit(signed)), own, F.lit(number)))
    return F.array(*cells)


def spanning_links(values: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links in range that connect what is connected among ``values``: each
    value reached is compared with those not reached yet."""
    while len(values) > 1:
        reached, values = [values[0]], values[1:]
        while reached and len(values):
            at = reached.pop()
            near = np.bitwise_count(values ^ at) <= max_distance
            if near.any():
                yield at, values[near]
                reached.extend(values[near])
                values = values[~near]


def _cell_links(keys: np.ndarray, values: np.ndarray, max_distance: int) -> pa.RecordBatch:
    edges = np.flatnonzero(np.diff(keys)) + 1
    begin, end = np.concatenate([[0], edges]), np.append(edges, len(keys))
    pairs = begin[end - begin == 2]
    near = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_distance]
    a, b = [values[near]], [values[near + 1]]
    for i, j in zip(begin[end - begin > 2], end[end - begin > 2]):
        for at, others in spanning_links(values[i:j], max_distance):
            a.append(np.full(len(others), at, np.uint64))
            b.append(others)
    columns = [pa.array(np.concatenate(side).view(np.int64)) for side in (a, b)]
    return pa.RecordBatch.from_arrays(columns, ["a", "b"])


def near_links(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """``(a, b)`` pairs of distinct fingerprints in range, enough of them to
    connect every two that a chain of pairs in range connects."""

    def within_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last cell may go on
            if whole:
                yield _cell_links(keys[:whole], values[:whole], max_distance)
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield _cell_links(keys, values, max_distance)

    cells = fingerprints.select(F.explode(_cells(max_distance)).alias("cell"), "fingerprint")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(within_cells, "a long, b long").distinct()


def near_groups(fingerprints: DataFrame, key: str, max_distance: int = 4) -> DataFrame:
    """``(fingerprint, component_id, rows)`` of each distinct fingerprint:
    the smallest key and the number of rows in its group."""
    nodes = stored(fingerprints.groupBy("fingerprint").agg(F.min(key).alias("_key"), F.count("*").alias("_n")), "simhashes")
    roots = connected_components(near_links(nodes.select("fingerprint"), max_distance))
    nodes = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = nodes.groupBy("root").agg(F.min("_key").alias("component_id"), F.sum("_n").alias("rows"))
    return nodes.join(groups, "root").select("fingerprint", "root", "component_id", "rows")


def find_near_copies(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every
    row: the smallest key that a chain of texts in range reaches. Null texts
    and texts without words share fingerprint 0; a null key is no smallest
    key unless the group has no other."""
    prints = stored(df.select(F.col(key), fingerprint(F.col(text), shingle_words).alias("fingerprint")), "simhashes")
    rows = prints.join(near_groups(prints, key, max_distance), "fingerprint")
    return rows.select(key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """``df`` with one row of each group of near copies: that with the
    smallest key."""
    rows = df.select(F.col(key), *row_hashes(key, text), fingerprint(F.col(text), shingle_words).alias("fingerprint"))
    rows = stored(rows, "simhashes")
    groups = near_groups(rows, key, max_distance).where("rows > 1")
    members = stored(rows.join(groups, "fingerprint"), "near-copies")
    first = members.where(F.col(key).eqNullSafe(F.col("component_id")))
    kept = first.groupBy("root").agg(F.min(F.struct("__row", "__also")).alias("_kept")).select("_kept.__row", "_kept.__also")
    again = first.groupBy("__row", "__also").agg(F.count("*").alias("_n")).where("_n > 1")
    repeated = again.join(kept, ["__row", "__also"], "left_semi")
    dropped = members.join(kept, ["__row", "__also"], "left_anti")
    dropped, repeated = (stored(rows.select("__row", "__also"), "copied-rows") for rows in (dropped, repeated))
    return without_rows(df, [key, text], dropped, repeated)
