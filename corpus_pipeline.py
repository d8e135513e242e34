"""Cleans a corpus of documents and mixes its sources, stage by stage.

Every stage gets what the one before it kept, from Parquet, and returns the
documents that it keeps. The last one adds ``copies``, how often the mix takes
a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarsnap.llm.decontaminate import drop_contaminated
from scholarsnap.llm.exact_dedup import drop_copies
from scholarsnap.llm.jobs import LANGUAGE_DOCUMENTS
from scholarsnap.llm.language import UNKNOWN, fit_language, language_sample
from scholarsnap.llm.mixing import count_words, mix
from scholarsnap.llm.simhash import drop_near_copies
from scholarsnap.llm.storage import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language and names those that lack one."""
    model = fit_language(language_sample(docs, LANGUAGE_DOCUMENTS))
    found = docs.select(F.struct("*").alias("record"), model.predict(F.col("text")).alias("found"))
    lang = F.coalesce(F.col("record")["lang"], "found.language").alias("lang")
    columns = [lang if name == "lang" else F.col("record")[name].alias(name) for name in docs.columns]
    return found.where(F.col("found.language") != UNKNOWN).select(*columns)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of the documents with equal texts."""
    return drop_copies(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_copies(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents so that the sources come near their target weights."""
    sized = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "document-sizes")
    return mix(docs, sized)


STAGES = [
    ("language", identify_language),
    ("exact_copies", deduplicate),
    ("near_copies", deduplicate_near),
    ("benchmark", decontaminate),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
