"""One row per ID: keep the newest record, and merge batches by ID.

Two strategies, chosen at run time:

* ``latest_per_id`` picks the newest record of every ID with ``max_by``
  inside a ``groupBy``. ``max_by`` has a partial (map-side) step, so each
  task reduces its share of a hot ID to one row before the shuffle: an ID
  held by a third of all rows costs no more than any other. It shuffles
  every record once.
* ``one_row_per_id`` first counts records per ID over the ID column alone
  (a cheap, map-side-combined aggregate that shuffles IDs, not records).
  When the IDs held more than once are few enough to broadcast (measured,
  not guessed), records of unique IDs pass through without any shuffle and
  only the repeated IDs go through ``latest_per_id``. Otherwise it falls back
  to ``latest_per_id`` on everything. Catalogue snapshots repeat a small
  share of IDs, so the full records of a load are normally never shuffled.

Rows whose key is null are passed through as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from scholarsnap.operators.joins import DEFAULT_BROADCAST_ROWS, checked_broadcast

# Default order of preference: latest updated_date, then greatest file path.
DEFAULT_ORDER = ("updated_date", "source_file")


def _has_map(dtype) -> bool:
    if isinstance(dtype, MapType):
        return True
    for attr in ("elementType", "valueType", "keyType"):
        if hasattr(dtype, attr) and _has_map(getattr(dtype, attr)):
            return True
    if hasattr(dtype, "fields"):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False


def latest_per_id(df: DataFrame, key: str = "id", order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values (nulls
    lose), then the greatest content hash, so the choice never depends on
    partitioning. Column order is kept."""
    others = [c for c in df.columns if c != key]
    order = [c for c in order if c in df.columns]
    hashable = [F.col(c) for c in others if not _has_map(df.schema[c].dataType)]
    tiebreak = F.xxhash64(*hashable) if hashable else F.lit(0)
    ranking = F.struct(*[F.col(c) for c in order], tiebreak.alias("_h"))
    value = F.struct(*[F.col(c) for c in others])
    picked = df.groupBy(key).agg(F.max_by(value, ranking).alias("_r"))
    return picked.select(key, "_r.*").select(*df.columns)


def repeated_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys held by more than one row, computed from the key column alone
    and written to the checkpoint folder so that later jobs reuse them."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > 1).select(key).checkpoint()


def one_row_per_id(
    df: DataFrame,
    key: str = "id",
    order: Sequence[str] = DEFAULT_ORDER,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """One row per ``key``, as ``latest_per_id``, shuffling whole records only
    for keys that repeat (see the module docstring). ``transform`` (a
    projection that keeps ``key`` and the ``order`` columns, such as a cleaner)
    is applied to each part after the split, so that the split filters raw rows
    and every row is transformed once."""
    transform = transform or (lambda d: d)
    dups = repeated_keys(df, key)
    n = dups.count()
    if n == 0:
        return transform(df)
    if n > max_broadcast_rows:
        keyed = latest_per_id(transform(df.where(F.col(key).isNotNull())), key, order)
        return keyed.unionByName(transform(df.where(F.col(key).isNull())))
    side = checked_broadcast(dups, max_broadcast_rows, rows=n)
    unique = transform(df.join(side, key, "left_anti"))
    again = latest_per_id(transform(df.join(side, key, "left_semi")), key, order)
    return unique.unionByName(again).select(*unique.columns)


def replace_by_id(
    existing: DataFrame, batch: DataFrame, key: str = "id", max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Existing rows whose key is not in ``batch``, plus every row of
    ``batch`` (which must hold one row per key). A batch record replaces the
    old record of its key whole. The batch's keys are broadcast when their
    measured count allows; otherwise the anti-join shuffles."""
    keys = batch.select(key).where(F.col(key).isNotNull())
    keys = checked_broadcast(keys, max_broadcast_rows)
    kept = existing.join(keys, key, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def upsert_by_id(
    existing: DataFrame | None,
    batch: DataFrame,
    key: str = "id",
    order: Sequence[str] = DEFAULT_ORDER,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Merge a batch into existing rows by ``key``.

    Within the batch the newest record of a key wins; a batch record then
    replaces the existing record of its key whole (fields it lacks do not
    survive). Applying the same batch twice gives the same rows.
    """
    new = one_row_per_id(batch, key, order, max_broadcast_rows)
    if existing is None:
        return new
    return replace_by_id(existing, new, key, max_broadcast_rows)
