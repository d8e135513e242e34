"""Sorted tables whose parts are known: a reader opens only those it needs.

The rows are sorted across the cluster and written in parts that follow each
other. A small table beside them says how many rows each part has and between
which values its leading column lies. A page of a ranking or the rows of one
value are then read from the few parts that hold them, however large the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PART, PLACE = "_part", "_place"


class SortedTable:
    """A table in one folder, written once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, order: Sequence[Column], leading: str | None = None) -> SortedTable:
        """Write ``df`` in the given order. ``leading`` names the column that
        ``with_value`` looks up; it must be the first of the order, ascending.
        Rows of one value may fill many parts if the order goes on."""
        # The generated number holds the partition above bit 33, the place in it below.
        rows = df.orderBy(*order).withColumn(PLACE, F.monotonically_increasing_id())
        rows = rows.withColumn(PART, F.shiftright(PLACE, 33).cast("int"))
        rows = rows.withColumn(PLACE, F.col(PLACE).bitwiseAND(F.lit((1 << 33) - 1)))
        rows.write.partitionBy(PART).parquet(f"{self.path}/rows")
        least, greatest = (F.col(leading) if leading else F.lit(None).cast("string") for _ in range(2))
        stored = self.spark.read.schema(rows.schema).parquet(f"{self.path}/rows")
        parts = stored.groupBy(PART).agg(
            F.count(F.lit(1)).alias("rows"), F.min(least).alias("least"), F.max(greatest).alias("greatest")
        )
        earlier = F.sum("rows").over(Window.orderBy(PART)) - F.col("rows")
        parts.withColumn("earlier", earlier).coalesce(1).write.parquet(f"{self.path}/parts")
        return self

    def parts(self) -> DataFrame:
        """``(_part, rows, least, greatest, earlier)``, a row for each part."""
        return self.spark.read.parquet(f"{self.path}/parts")

    def slice(self, first: int, last: int) -> DataFrame:
        """Rows ``first`` to ``last`` of the order, counted from 1, with their
        ``rank``."""
        reached = self.parts().where((F.col("earlier") < last) & (F.col("earlier") + F.col("rows") >= first))
        before = {row[PART]: row["earlier"] for row in reached.collect()}
        if not before:
            return self._rows([]).withColumn("rank", F.col(PLACE)).drop(PART, PLACE)
        earlier = F.create_map(*[F.lit(number) for entry in before.items() for number in entry])
        rows = self._rows(list(before)).withColumn("rank", earlier[F.col(PART)] + F.col(PLACE) + 1)
        return rows.where(F.col("rank").between(first, last)).drop(PART, PLACE)

    def _rows(self, parts: list[int]) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/rows").where(F.col(PART).isin(parts))

    def with_value(self, leading: str, values: Sequence) -> DataFrame:
        """Rows whose leading column equals one of ``values``."""
        inside = F.lit(False)
        for value in values:
            inside = inside | F.lit(value).between(F.col("least"), F.col("greatest"))
        rows = self._rows([row[PART] for row in self.parts().where(inside).collect()])
        return rows.where(F.col(leading).isin(list(values))).drop(PART, PLACE)
