"""Load-ready bulk files: an action line and a document line per record.

Each record becomes the pair ``{"index":{"_index":<index>,"_id":<id>}}``
and its document as compact JSON with null fields omitted. Files hold at
most ``batch_size`` records, so each file is one bulk request.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarsnap.sinks.versioned import VersionedTable

# Records per file, the batch size of one bulk request.
DEFAULT_BATCH_SIZE = 1000
# Times to the microsecond, as the catalogue states them.
FULL_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def bulk_actions(df: DataFrame, index: str, key: str = "id", json_options: Mapping[str, str] | None = None) -> DataFrame:
    """``(id, action, document)`` for every record of ``df``."""
    action = F.to_json(
        F.struct(F.struct(F.lit(index).alias("_index"), F.col(key).alias("_id")).alias("index"))
    )
    document = F.to_json(F.struct(*[F.col(c) for c in df.columns]), dict(json_options or {}))
    return df.select(F.col(key).alias("id"), action.alias("action"), document.alias("document"))


def write_bulk_ndjson(actions: DataFrame, path: str, batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Write action/document pairs as text files of at most ``batch_size``
    records each (two lines per record)."""
    (
        actions.select(F.concat_ws("\n", "action", "document").alias("value"))
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", batch_size)
        .text(path)
    )


def read_bulk_ndjson(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """``(target, id, document)`` of every record in folders of bulk files."""
    lines = spark.read.text(list(paths), wholetext=True).select(F.split(F.rtrim("value", F.lit("\n")), "\n").alias("lines"))
    pairs = F.transform(F.sequence(F.lit(1), F.size("lines"), F.lit(2)), lambda n: F.slice("lines", n, 2))
    pairs = lines.where(F.size("lines") > 1).select(F.explode(pairs).alias("pair"))
    action = F.from_json(F.col("pair")[0], "index struct<_index:string,_id:string>")["index"]
    return pairs.select(action["_index"].alias("target"), action["_id"].alias("id"), F.col("pair")[1].alias("document"))


def export_version(spark: SparkSession, root: str, version: str, entities: Iterable[str], path: str) -> DataFrame:
    """Write every record of a loaded version as bulk files below the new folder
    ``path``, a folder for each entity, and return what the files hold.

    The index of a record is named as its table, ``<entity>_<version>``. Fails if
    an entity was never loaded."""
    folders = []
    for entity in entities:
        table = VersionedTable(spark, root, entity, version)
        rows = table.read()
        if rows is None:
            raise ValueError(f"nothing was loaded into {table.path}")
        folders.append(f"{path.rstrip('/')}/{entity}")
        write_bulk_ndjson(bulk_actions(rows.drop("source_file"), table.name, json_options=FULL_TIMES), folders[-1])
    return reduce(DataFrame.unionByName, [read_bulk_ndjson(spark, [folder]) for folder in folders])
