"""Scan gzipped JSON Lines archives and parse raw lines into typed records.

Raw lines are rows ``(entity, source_file, line_no, line)``. Parsing keeps
the line's provenance, reads the record with the entity's schema, holds
declared scalars to their types and gives every line that cannot be loaded
a reason:

* ``empty``       the line is empty or white space only;
* ``malformed``   the text is not one JSON object;
* ``missing_id``  the object has no id, or it is null or '' after
                  shortening;
* ``bad_type``    a declared field does not fit its type.

The checks apply in that order. A line is parsed once: as the only element of a
list, which tells one object from several in a row. A map field whose object
repeats a key keeps the key at its first place with its last value, as a JSON
parser does.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from scholarsnap.functions.abstract import resolve_repeated_keys
from scholarsnap.functions.ids import json_number_text, short_key
from scholarsnap.schemas import entity_schema

_INTEGRAL = (ShortType, IntegerType, LongType)


def read_jsonl_files(
    spark: SparkSession, root: str, paths: Iterable[str] | None = None, *, line_numbers: bool = False
) -> DataFrame:
    """Read gzipped JSON Lines archives as raw lines.

    ``paths`` are relative to ``root`` (for example the pending files of a
    load); ``None`` reads every data archive below ``root``. Each gzip file is
    unzipped by one task, which deals its lines to all tasks, so that parsing them
    doesn't wait for the largest file. ``source_file`` is the path relative to the root
    and ``entity`` its first part. With ``line_numbers``, lines are numbered
    within their file by a window over the file (one file per group, bounded
    by the archive size); without, ``line_no`` is null.
    """
    root = root.rstrip("/")
    if paths is None:
        targets = [f"{root}/{entity_glob()}/*/*.gz"]
    else:
        targets = [f"{root}/{p}" for p in paths]
    if not targets:
        return spark.createDataFrame([], "entity string, source_file string, line_no bigint, line string")
    raw = spark.read.option("lineSep", "\n").text(targets).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file")
    )
    bare_root = root.split("://", 1)[-1]
    rel = F.regexp_extract(F.col("_file"), r"^.*?" + _re_escape(bare_root.lstrip("/")) + r"/(.*)$", 1)
    raw = raw.withColumn("source_file", rel).withColumn("entity", F.split(rel, "/").getItem(0))
    if line_numbers:
        order = Window.partitionBy("source_file").orderBy(F.monotonically_increasing_id())
        raw = raw.withColumn("line_no", F.row_number().over(order).cast("bigint"))
    else:
        raw = raw.withColumn("line_no", F.lit(None).cast("bigint"))
    return raw.select("entity", "source_file", "line_no", "line").repartition("line")


def entity_glob() -> str:
    """A path glob matching the entity directories only (not merged_ids)."""
    from scholarsnap.plans.entities import ENTITIES

    return "{" + ",".join(ENTITIES) + "}"


def _re_escape(s: str) -> str:
    import re

    return re.escape(s)


def with_object(lines: DataFrame, name: str, schema: StructType | MapType) -> DataFrame:
    """``lines`` with the value of each line that is exactly one JSON object,
    else null. Every line is parsed once, however often the value is used."""
    values = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), ArrayType(schema), {"allowSingleQuotes": "false"})
    braced = F.col("line").rlike(r"^\s*\{") & F.col("line").rlike(r"\}\s*$")
    one = F.when(braced & (F.size(name) == 1), F.get(name, F.lit(0)))
    return lines.withColumn(name, values).withColumn(name, one)


def text_schema(schema: StructType) -> StructType:
    """The record schema with every top-level scalar that is not a string
    read as text, so that a value of the wrong type never fails the parse and
    can be judged by ``conform_value``. The ID keeps its JSON type."""
    fields = []
    for f in schema.fields:
        if f.name == "id":
            fields.append(StructField(f.name, VariantType(), True))
        elif _is_scalar(f.dataType) and not isinstance(f.dataType, StringType):
            fields.append(StructField(f.name, StringType(), True))
        else:
            fields.append(f)
    return StructType(fields)


def _is_scalar(t: DataType) -> bool:
    return not isinstance(t, StructType) and t.typeName() not in ("array", "map")


def conform_value(text: Column, target: DataType) -> Column:
    """Typed value of a text read from JSON, or null when it does not fit.

    Integers accept a JSON integer or a text of optional sign and digits
    within the type's range ('12' is 12; 40000, 'x', '12.7' and true fail
    a smallint). Booleans accept true and false. Timestamps accept a date
    or date-time text.
    """
    if isinstance(target, _INTEGRAL):
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(target))
    if isinstance(target, BooleanType):
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    if isinstance(target, (TimestampNTZType, TimestampType, DateType)):
        return F.when(text.rlike(r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), text.try_cast(target))
    return text.try_cast(target)


def parse_lines(
    lines: DataFrame,
    entity: str,
    declared: Iterable[str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Parse raw lines of one entity into typed records with a reject reason.

    Output: the record columns of the entity's schema, then
    ``source_file``, ``_line_no``, ``_line``, ``_parsed`` (the line is one
    JSON object), ``_id_number`` (the id was a JSON number), ``_bad_type``
    and ``_reason`` (null for a loadable record). ``declared`` lists the
    scalar fields whose type failure rejects the record; by default every
    typed top-level scalar.
    """
    schema = schema or entity_schema(entity)
    typed_scalars = [
        f for f in schema.fields if _is_scalar(f.dataType) and not isinstance(f.dataType, StringType)
    ]
    declared = [f.name for f in typed_scalars] if declared is None else list(declared)

    df = with_object(lines.select("source_file", "line_no", "line"), "_p", text_schema(schema))
    df = df.withColumnsRenamed({"line_no": "_line_no", "line": "_line"})
    empty = F.col("_line").isNull() | F.col("_line").rlike(r"^\s*$")
    one_object = F.col("_p").isNotNull()
    id_kind = F.schema_of_variant("_p.id")
    id_number = F.coalesce(id_kind.rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.lit(False))
    raw_id = F.try_variant_get("_p.id", "$", "string")
    id_double = F.when(id_number, F.try_variant_get("_p.id", "$", "double"))
    cols: list[Column] = []
    checks: list[Column] = []
    for f in schema.fields:
        src = F.col(f"_p.{f.name}")
        if f.name == "id":
            cols.append(F.when(id_number, json_number_text(raw_id, id_double)).otherwise(raw_id).alias("id"))
        elif f in typed_scalars:
            typed = conform_value(src, f.dataType)
            cols.append(typed.alias(f.name))
            if f.name in declared:
                checks.append(src.isNotNull() & typed.isNull())
        elif f.dataType.typeName() == "map":
            cols.append(resolve_repeated_keys(src).alias(f.name))
        else:
            cols.append(src.alias(f.name))
    bad_type = F.lit(False)
    for c in checks:
        bad_type = bad_type | c
    df = df.select(
        *cols,
        "source_file",
        "_line_no",
        "_line",
        one_object.alias("_parsed"),
        (one_object & id_number).alias("_id_number"),
        (one_object & bad_type).alias("_bad_type"),
        empty.alias("_empty"),
    )
    key = short_key(F.col("id"))
    reason = (
        F.when(F.col("_empty"), F.lit("empty"))
        .when(~F.col("_parsed"), F.lit("malformed"))
        .when(key.isNull() | (key == ""), F.lit("missing_id"))
        .when(F.col("_bad_type"), F.lit("bad_type"))
    )
    return df.withColumn("_reason", reason).drop("_empty")


def typed_records(df: DataFrame, entity: str, schema: StructType | None = None) -> DataFrame:
    """Rows of a typed entity table in the shape of ``parse_lines``: the
    record columns, ``source_file``, null line provenance, and
    ``missing_id`` as the only possible reject reason."""
    schema = schema or entity_schema(entity)
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    key = short_key(F.col("id"))
    return df.select(
        *cols,
        "source_file",
        F.lit(None).cast("bigint").alias("_line_no"),
        F.lit(None).cast("string").alias("_line"),
        F.lit(True).alias("_parsed"),
        F.lit(False).alias("_id_number"),
        F.lit(False).alias("_bad_type"),
        F.when(key.isNull() | (key == ""), F.lit("missing_id")).alias("_reason"),
    )
