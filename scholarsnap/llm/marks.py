"""A bitmap of fixed size that tells which hashes may belong to a set.

A few rows often have to meet others of their key while most rows have no
partner. Marking the hashes that have one lets every task pick its candidates
by a broadcast table that never exceeds ``2**WORD_BITS`` rows, however large
the set is. A mark may be shared by chance, so the exact comparison follows;
no member of the set is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 18


def _word(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - WORD_BITS)


def _bit(hashed: Column) -> Column:
    place = F.shiftrightunsigned(hashed, 58 - WORD_BITS).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def marks(hashes: DataFrame) -> DataFrame:
    """The bitmap of a frame with one long column of hashes."""
    hashed = F.col(hashes.columns[0])
    return hashes.groupBy(_word(hashed).alias("__word")).agg(F.bit_or(_bit(hashed)).alias("__bits"))


def with_mark(df: DataFrame, hashed: Column, bitmap: DataFrame, name: str = "__marked") -> DataFrame:
    """``df`` with a boolean: the row's hash may be in the marked set."""
    joined = df.withColumn("__hash", hashed).withColumn("__word", _word(F.col("__hash")))
    joined = joined.join(F.broadcast(bitmap), "__word", "left")
    marked = F.coalesce(F.col("__bits").bitwiseAND(_bit(F.col("__hash"))) != 0, F.lit(False))
    return joined.withColumn(name, marked).drop("__word", "__bits", "__hash")


def row_hashes(*columns: str) -> list[Column]:
    """Two hashes that tell a row by the values of ``columns``. A hash goes on
    from that of the columns before, so the second one starts differently."""
    return [F.xxhash64(*columns).alias("__row"), F.xxhash64(F.lit("again"), *columns).alias("__also")]


def without_rows(df: DataFrame, columns: list[str], dropped: DataFrame, repeated: DataFrame) -> DataFrame:
    """``df`` without the rows in ``dropped`` and with one of each in
    ``repeated``, both given by ``row_hashes`` of ``columns``. Only those rows
    are shuffled, and the few that share a mark with them."""
    pair = ["__row", "__also"]
    listed = dropped.select(pair).unionByName(repeated.select(pair))
    # In a struct, columns of any name stay apart from those that are added.
    marked = with_mark(df.select(F.struct("*").alias("__record"), *row_hashes(*columns)), F.col("__row"), marks(listed))
    some = marked.where("__marked")
    others = some.join(listed, pair, "left_anti")
    single = some.join(repeated, pair, "left_semi").dropDuplicates(pair)
    kept = marked.where("NOT __marked").unionByName(others).unionByName(single)
    return kept.select(*unpacked("__record", df))


def unpacked(record: str, df: DataFrame) -> list[Column]:
    """The columns of ``df`` from a struct of them."""
    return [F.col(record)[name].alias(name) for name in df.columns]
