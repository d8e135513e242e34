"""Operators on nested records: drop fields, prune empty values, and clean
each object of an array.

All of them compile to one projection (``select``) built from
``dropFields``, ``withField`` and ``transform``; none explodes an array or
shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType


def is_empty(c: Column, dtype: DataType) -> Column:
    """True when a value counts as empty at one level: null, '', an empty
    array or map, or a struct whose fields are all null. Numbers (0, 0.0),
    booleans (false) and white space are values, not empty."""
    if isinstance(dtype, StringType):
        return c.isNull() | (c == "")
    if isinstance(dtype, (ArrayType, MapType)):
        return c.isNull() | (F.size(c) == 0)
    if isinstance(dtype, StructType):
        if not dtype.fields:
            return F.lit(True)
        present = None
        for f in dtype.fields:
            cond = c[f.name].isNotNull()
            present = cond if present is None else (present | cond)
        return ~present
    return c.isNull()


def prune_value(c: Column, dtype: DataType) -> Column:
    """The value, or null when it is empty (see ``is_empty``)."""
    if isinstance(dtype, StringType):
        return F.nullif(c, F.lit(""))
    return F.when(~is_empty(c, dtype), c)


def prune_struct(c: Column, dtype: StructType) -> Column:
    """Prune the fields of one struct (one level). The struct itself is kept,
    even when no field is left; a null struct stays null."""
    out = c
    for f in dtype.fields:
        if isinstance(f.dataType, StringType) or isinstance(f.dataType, (ArrayType, MapType, StructType)):
            out = out.withField(f.name, prune_value(c[f.name], f.dataType))
    return out


def prune_struct_to_null(c: Column, dtype: StructType) -> Column:
    """Prune the fields of a struct, then turn it into null if no field is
    left."""
    pruned = prune_struct(c, dtype)
    return F.when(~is_empty(pruned, dtype), pruned)


def prune_empty(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Prune the top level of each record: every column that is empty becomes
    null. Nested levels are left as they are. Columns in ``keep`` are not
    touched (provenance columns, for example)."""
    keep = set(keep)
    cols = []
    for f in df.schema.fields:
        if f.name in keep:
            cols.append(F.col(f.name))
        else:
            cols.append(prune_value(F.col(f.name), f.dataType).alias(f.name))
    return df.select(*cols)


def struct_field_names(dtype: DataType) -> list[str]:
    return [f.name for f in dtype.fields] if isinstance(dtype, StructType) else []


def drop_struct_fields(c: Column, dtype: StructType, names: Iterable[str]) -> Column | None:
    """Drop the named fields of a struct column; absent names are ignored.
    Returns None when no field would be left (the caller drops the parent)."""
    present = [n for n in names if n in struct_field_names(dtype)]
    if not present:
        return c
    if len(present) == len(dtype.fields):
        return None
    return c.dropFields(*present)


def drop_fields(
    df: DataFrame,
    top: Iterable[str] = (),
    nested: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Remove top-level columns and fields of top-level struct columns.

    Names that do not exist are ignored. A struct left with no field is
    removed as a whole. A null struct stays null.
    """
    top = set(top)
    nested = dict(nested or {})
    cols = []
    for f in df.schema.fields:
        if f.name in top:
            continue
        c = F.col(f.name)
        if f.name in nested and isinstance(f.dataType, StructType):
            dropped = drop_struct_fields(c, f.dataType, nested[f.name])
            if dropped is None:
                continue
            c = dropped
        cols.append(c.alias(f.name))
    return df.select(*cols)


def transform_elements(
    df: DataFrame, column: str, fn: Callable[[Column, StructType], Column]
) -> DataFrame:
    """Apply ``fn(element, element_type)`` to each object of an array column,
    keeping element order and count. Absent columns are ignored."""
    if column not in df.columns:
        return df
    dtype = df.schema[column].dataType
    if not (isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType)):
        return df
    et = dtype.elementType
    return df.withColumn(column, F.transform(F.col(column), lambda x: fn(x, et)))


def shorten_fields(c: Column, dtype: StructType, names: Iterable[str], fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn`` to the named string fields of a struct that exist."""
    out = c
    for n in names:
        if n in struct_field_names(dtype):
            out = out.withField(n, fn(c[n]))
    return out


def clean_elements(
    df: DataFrame,
    column: str,
    shorten: Iterable[str] = (),
    drop: Iterable[str] = (),
    prune: bool = True,
    shortener: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Shorten, prune and drop inside each object of an array column.

    Order and length are kept, also when an element ends up with no field
    left. A null array stays null.
    """
    from scholarsnap.functions.ids import short_id

    shortener = shortener or short_id
    shorten = list(shorten)
    drop = list(drop)

    def fn(x: Column, et: StructType) -> Column:
        y = shorten_fields(x, et, shorten, shortener)
        if prune:
            y = prune_struct(y, et)
        kept = [n for n in drop if n in struct_field_names(et)]
        if kept and len(kept) < len(et.fields):
            y = y.dropFields(*kept)
        return y

    return transform_elements(df, column, fn)


def update_struct(
    df: DataFrame, column: str, fn: Callable[[Column, StructType], Column]
) -> DataFrame:
    """Replace a struct column by ``fn(column, type)``; absent columns and
    non-struct columns are ignored."""
    if column not in df.columns:
        return df
    dtype = df.schema[column].dataType
    if not isinstance(dtype, StructType):
        return df
    return df.withColumn(column, fn(F.col(column), dtype))


def shorten_columns(df: DataFrame, names: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to the named top-level columns that exist."""
    present = [n for n in names if n in df.columns]
    if not present:
        return df
    return df.withColumns({n: fn(F.col(n)) for n in present})


def shorten_struct(df: DataFrame, column: str, names: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to named fields of a top-level struct column."""
    names = list(names)
    return update_struct(df, column, lambda c, t: shorten_fields(c, t, names, fn))


def prune_nested(df: DataFrame, column: str) -> DataFrame:
    """Prune the fields of a top-level struct column; a struct with no field
    left becomes null."""
    return update_struct(df, column, prune_struct_to_null)
