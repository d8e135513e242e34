"""Exact duplicates of whole texts.

Each partition puts the fingerprints of its texts into a counting quotient
filter: the leading bits choose a run, the run holds the remaining bits sorted,
each with its count. Runs with the same leading bits merge by adding up equal
remainders, without loss. Only texts whose fingerprint has a count above one
are compared byte by byte, by grouping on the text itself, which combines
copies before they are shuffled. All other texts are unique and never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .marks import marks, row_hashes, with_mark, without_rows
from .storage import stored

# Fingerprints of a run, about.
RUN_LENGTH = 1 << 15
# Fingerprints that a task holds before it sends them on.
FILTER_SIZE = 1 << 22


def normalised(text: Column) -> Column:
    """Runs of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _runs(fingerprints: np.ndarray, quotient_bits: int) -> pa.RecordBatch:
    values, counts = np.unique(fingerprints, return_counts=True)
    quotients = (values >> np.uint64(64 - quotient_bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(quotients, prepend=-1))
    offsets = pa.array(np.append(starts, len(values)), pa.int32())
    remainders = values & np.uint64((1 << 64 - quotient_bits) - 1)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(quotients[starts]),
            pa.ListArray.from_arrays(offsets, pa.array(remainders.astype(np.int64))),
            pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64))),
        ],
        ["quotient", "remainders", "counts"],
    )


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """``(fingerprint, copies)`` of the values that a frame with one long
    column holds more than once."""
    quotient_bits = max(4, (fingerprints.count() // RUN_LENGTH).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            if sum(map(len, held)) >= FILTER_SIZE:
                yield _runs(np.concatenate(held), quotient_bits)
                held = []
        if held:
            yield _runs(np.concatenate(held), quotient_bits)

    def merge(runs: pa.Table) -> pa.Table:
        runs = runs.combine_chunks()
        remainders = runs["remainders"].combine_chunks().flatten().to_numpy()
        counts = runs["counts"].combine_chunks().flatten().to_numpy()
        values, owner = np.unique(remainders, return_inverse=True)
        copies = np.bincount(owner, counts, len(values)).astype(np.int64)
        quotient = np.uint64(runs["quotient"][0].as_py()) << np.uint64(64 - quotient_bits)
        again = copies > 1
        full = (values[again].view(np.uint64) | quotient).view(np.int64)
        return pa.table({"fingerprint": full, "copies": copies[again]})

    filters = fingerprints.mapInArrow(build, "quotient long, remainders array<long>, counts array<long>")
    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long, copies long")


def _groups(df: DataFrame, key: str, text: str, fingerprints: DataFrame) -> DataFrame:
    """``(_digest, keep_id, group_size)`` of the texts that several rows hold,
    found equal byte by byte."""
    repeated = stored(marks(repeated_fingerprints(fingerprints).select("fingerprint")), "repeated-texts")
    candidates = with_mark(df.select(key, text), F.xxhash64(normalised(F.col(text))), repeated).where("__marked")
    equal = candidates.groupBy(normalised(F.col(text)).alias("_text"))
    groups = equal.agg(F.min(key).alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    return stored(groups.select(F.unhex(F.sha2("_text", 256)).alias("_digest"), "keep_id", "group_size"), "equal-texts")


def _digests(df: DataFrame, key: str, text: str, *more: Column) -> DataFrame:
    plain = normalised(F.col(text))
    columns = [F.xxhash64(plain).alias("_fingerprint"), F.unhex(F.sha2(plain, 256)).alias("_digest")]
    return stored(df.select(F.col(key), *columns, *more), "text-digests")


def find_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``key``, ``keep_id`` (the smallest key with
    an equal text), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical once runs of white space are one
    space; a null text is empty. Exactly one row of a group is kept, also where
    its key repeats. A null key comes after all others."""
    digests = _digests(df, key, text, F.monotonically_increasing_id().alias("__row"))
    groups = _groups(df, key, text, digests.select("_fingerprint"))
    first = digests.join(groups, "_digest").where(F.col(key).eqNullSafe(F.col("keep_id")))
    first = first.groupBy("_digest").agg(
        F.min("__row").alias("_kept"), F.first("keep_id").alias("keep_id"), F.first("group_size").alias("group_size")
    )
    rows = digests.join(first, "_digest", "left")
    return rows.select(
        key,
        F.when(F.col("_kept").isNull(), F.col(key)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("__row") == F.col("_kept"), F.lit(True)).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )


def drop_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row of each group of equal texts: that with the
    smallest key."""
    digests = _digests(df, key, text, *row_hashes(key, text))
    groups = _groups(df, key, text, digests.select("_fingerprint"))
    members = digests.join(groups, "_digest").withColumn("_first", F.col(key).eqNullSafe(F.col("keep_id")))
    # Rows of the smallest key may differ in white space: one of them is kept.
    kept = members.where("_first").groupBy("_digest").agg(F.min(F.struct("__row", "__also")).alias("_kept"))
    kept = stored(kept.select("_kept.__row", "_kept.__also"), "kept-rows")
    again = members.where("_first").groupBy("__row", "__also").agg(F.count("*").alias("_n"))
    repeated = again.where("_n > 1").join(kept, ["__row", "__also"], "left_semi")
    dropped = members.join(kept, ["__row", "__also"], "left_anti")
    dropped, repeated = (stored(rows.select("__row", "__also"), "copied-rows") for rows in (dropped, repeated))
    return without_rows(df, [key, text], dropped, repeated)
