"""The ledger of finished files: an append-only Parquet table.

A file is marked only after every record of it was written, also when it
produced no record. A mark is keyed on ``(entity, version, path, size,
modified)``, so a rewritten archive (new size or time) or a new version is
loaded again. Marking twice changes nothing: rows already marked are not
appended again, and readers take distinct marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarsnap.operators.joins import checked_broadcast
from scholarsnap.schemas import LEDGER_DDL
from scholarsnap.sinks.versioned import path_missing

MARK_KEYS = ["entity", "version", "path", "size", "modified"]


class Ledger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_DDL).parquet(self.path)
        except Exception as exc:
            if path_missing(exc):
                return self.spark.createDataFrame([], LEDGER_DDL)
            raise

    def marks(self, version: str | None = None) -> DataFrame:
        """Distinct marks, optionally of one version."""
        df = self.read()
        if version is not None:
            df = df.where(F.col("version") == version)
        return df.select(*MARK_KEYS).distinct()

    def seed(self, rows: DataFrame) -> None:
        """Start the ledger from marks kept elsewhere (for example a table
        exported from an earlier system)."""
        rows.select(*[F.col(c) for c in LEDGER_DDL_COLUMNS]).write.mode("append").parquet(self.path)

    def append(self, finished: DataFrame, version: str) -> None:
        """Mark files finished for ``version``. ``finished`` has ``entity,
        path, size, modified``; files already marked are skipped."""
        new = finished.select(
            "entity", F.lit(version).alias("version"), "path", "size", F.col("modified").cast("timestamp_ntz")
        ).distinct()
        existing = checked_broadcast(self.marks(version))
        todo = new.join(existing, MARK_KEYS, "left_anti")
        todo.withColumn("finished_at", F.localtimestamp()).select(*LEDGER_DDL_COLUMNS).write.mode(
            "append"
        ).parquet(self.path)


LEDGER_DDL_COLUMNS = ["entity", "version", "path", "size", "modified", "finished_at"]
