"""Joins that stay balanced when one key holds a large share of the rows.

``split_hot_join`` finds the keys of the large side that hold more than a
share of its rows. There can be at most ``1 / share`` of them, so the hot
key list has a proven size bound and is broadcast. Rows with a hot key are
joined against the matching slice of the other side, which is broadcast
too (one row per hot key after ``distinct``); the remaining rows take the
ordinary shuffle join. No task ever receives all rows of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarsnap.operators.joins import DEFAULT_BROADCAST_ROWS

# A key is hot when it holds more than this share of the large side's rows.
DEFAULT_HOT_SHARE = 0.001


def hot_keys(df: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Keys of ``df`` holding more than ``share`` of its rows (at most
    ``1 / share`` keys). The count per key is a partial aggregation, so hot
    keys are combined on the map side before any shuffle."""
    total = df.count()
    threshold = max(int(total * share), 1)
    return df.groupBy(key).count().where(F.col("count") > threshold).select(key)


def split_hot_join(
    big: DataFrame,
    other: DataFrame,
    key: str,
    how: str,
    share: float = DEFAULT_HOT_SHARE,
) -> DataFrame:
    """``big.join(other, key, how)`` for ``how`` in left_semi, left_anti,
    left and inner, where ``other`` is unique on ``key``. Hot keys of ``big``
    are joined by broadcast, the rest by shuffle. Both inputs are read more
    than once (count, hot keys, two branches), so they are checkpointed
    first and never recomputed from their sources."""
    if how not in ("left_semi", "left_anti", "left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    big = big.checkpoint()
    other = other.checkpoint()
    hot = F.broadcast(hot_keys(big, key, share).checkpoint())
    big_hot = big.join(hot, key, "left_semi")
    big_cold = big.join(hot, key, "left_anti")
    other_hot = F.broadcast(other.join(hot, key, "left_semi"))
    other_cold = other.join(hot, key, "left_anti")
    return big_hot.join(other_hot, key, how).unionByName(big_cold.join(other_cold, key, how))


def lookup_join(
    big: DataFrame, other: DataFrame, key: str, how: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """``big.join(other, key, how)`` where ``other`` is unique on ``key``:
    ``other`` is broadcast if its measured row count allows, else the join
    splits off hot keys."""
    if other.count() <= max_broadcast_rows:
        return big.join(F.broadcast(other), key, how)
    return split_hot_join(big, other, key, how)
