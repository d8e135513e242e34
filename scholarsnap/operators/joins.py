"""Joins with a size-checked broadcast side, and the merged-record drop.

A side is broadcast only after its row count has been measured and found
under a limit; otherwise the join stays a shuffle (sort-merge) join, and
adaptive execution may still switch strategy from runtime statistics. The
count is one small job over the side that would be broadcast, which is a
set of IDs or a file list, never the large table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarsnap.functions.ids import short_key

# Broadcast a join side only when it has at most this many rows.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checked_broadcast(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """``broadcast(side)`` when its measured row count is at most
    ``max_rows``, else ``side`` unchanged. Pass ``rows`` when the count is
    already known (for example, recorded when the side was written)."""
    n = side.count() if rows is None else rows
    return F.broadcast(side) if n <= max_rows else side


def drop_merged(
    records: DataFrame,
    merged_set: DataFrame,
    *,
    match: str = "short",
    id_col: str = "id",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    merged_rows: int | None = None,
) -> DataFrame:
    """Left anti-join: drop each record whose ID is in the merged set.

    ``merged_set`` has one column ``id``. With ``match="short"`` both sides
    are compared in short form (white space stripped, text after the last
    '/'); with ``match="raw"`` the record's ID as stored is compared with the
    merged ID exactly as written. Comparison is case-sensitive. A record with
    a null ID is kept; references to merged IDs in other fields stay.
    """
    if match not in ("short", "raw"):
        raise ValueError("match must be 'short' or 'raw'")
    key: Column = short_key(F.col(id_col)) if match == "short" else F.col(id_col)
    side = merged_set.select(F.col("id").alias("_merged_id")).distinct()
    side = checked_broadcast(side, max_broadcast_rows, merged_rows)
    return records.join(side, key == F.col("_merged_id"), "left_anti")
