"""Intermediate tables and samples shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, its
    lineage cut, safe from the loss of an executor."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(documents: DataFrame, labels: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """``(text, label)`` of about ``limit`` labelled documents, chosen by a
    hash of their key. Null labels and keys are no examples; of several labels
    of one key the largest counts."""
    labels = labels.where(F.col(key).isNotNull() & F.col("label").isNotNull())
    labels = labels.groupBy(key).agg(F.max("label").alias("label"))
    share = limit / max(limit, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_003)) < share * 1_000_003)
    return documents.select(key, "text").join(F.broadcast(chosen), key).select("text", "label")
