"""Fingerprints that tell whether two records hold the same content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _comparable(c: Column, dtype) -> Column:
    """A hashable form of a value; maps become entry arrays sorted by key so
    that entry order does not matter."""
    if isinstance(dtype, MapType):
        vt = dtype.valueType
        return F.array_sort(
            F.transform(
                F.map_entries(c),
                lambda e: F.struct(e["key"].alias("key"), _comparable(e["value"], vt).alias("value")),
            )
        )
    if isinstance(dtype, StructType):
        if any(isinstance(f.dataType, (MapType, StructType, ArrayType)) for f in dtype.fields):
            return F.struct(*[_comparable(c[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        return c
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, (MapType, StructType)):
        return F.transform(c, lambda x: _comparable(x, dtype.elementType))
    return c


def content_hash(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """A 128-bit fingerprint of a row's content (two 64-bit hashes with
    different seeds), ignoring ``exclude``. Maps compare regardless of
    entry order. Spark's hashes skip nulls and the bounds of arrays, so the
    values are hashed as JSON, which shows both."""
    cols = [_comparable(F.col(f.name), f.dataType) for f in df.schema.fields if f.name not in exclude]
    text = F.to_json(F.array(F.struct(*cols)), {"ignoreNullFields": "false"})
    return F.struct(F.xxhash64(text).alias("h1"), F.xxhash64(F.lit("salt"), text).alias("h2"))
