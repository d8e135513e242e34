"""Ready-to-run jobs of ``(spark, folder)`` over the text tables.

The folder holds ``documents`` (doc_id, text, lang, source), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding, label) as Parquet tables. Every job covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from .archive import header_field, page_of, read_archive, write_archive
from .clustering import cluster_vectors
from .decontaminate import find_passages
from .exact_dedup import find_copies
from .language import fit_language, language_sample
from .main_text import extract_main_text
from .mixing import count_words, mixing_plan, with_copies
from .negatives import mine_hard_negatives
from .packing import pack_documents
from .quality import fit_quality
from .secrets import secrets
from .simhash import find_near_copies
from .storage import labelled_sample, stored
from .toxicity import fit_toxicity

# Labelled documents that a classifier learns from, about.
TRAINING_DOCUMENTS = 10_000
# Documents of each language that its model learns from, about.
LANGUAGE_DOCUMENTS = 1_000
# Score from which a text counts as having the property.
DECISION = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A document's fold, by its ID alone; a null ID is in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def _examples(spark: SparkSession, folder: str, label: str, folds: int, held_out: int) -> DataFrame:
    labels = _table(spark, folder, "labels").where(_fold("doc_id", folds) != held_out)
    labels = labels.select("doc_id", F.col(label).alias("label"))
    return labelled_sample(_table(spark, folder, "documents"), labels, TRAINING_DOCUMENTS)


def _scored(documents: DataFrame, score: Column, folds: int, held_out: int) -> DataFrame:
    scored = documents.select("doc_id", (_fold("doc_id", folds) == held_out).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels outside fold 2 of 4."""
    documents = _table(spark, folder, "documents")
    model = fit_quality(documents, _examples(spark, folder, "quality", 4, 2))
    return _scored(documents, model.score(F.col("text")), 4, 2)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside fold 1 of 3."""
    model = fit_toxicity(_examples(spark, folder, "toxic", 3, 1))
    return _scored(_table(spark, folder, "documents"), model.score(F.col("text")), 3, 1)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with an equal text."""
    return find_copies(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the group of near copies it is in."""
    return find_near_copies(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a passage of the benchmark."""
    found = find_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("matches.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    items = F.array_sort(F.array_distinct("matches.items"))
    found = found.select("doc_id", "matches.n_words", hit.alias("n_hit"), items.alias("items"), "matches.longest")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest",
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    documents = _table(spark, folder, "documents")
    sized = stored(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")), "document-sizes")
    mixed = with_copies(sized, mixing_plan(sized, "doc_id"), "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to an archive, then tell what its records hold."""
    path = run_dir(spark, "page-archive")
    write_archive(_table(spark, folder, "pages"), path)
    return read_archive(spark, path).select(
        page_of("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        page_of("WARC-Refers-To").alias("refers_to"),
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, and all spans as text."""
    found = _table(spark, folder, "documents").select("doc_id", secrets(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))

    digest = F.sha2(listed(base), 256).alias("base_sha256")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), digest, listed(F.col("found")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = _table(spark, folder, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def identify_languages(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Language of every document, learned from those outside fold 0 of 5."""
    documents = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 5) == 0
    model = fit_language(language_sample(documents.where(~held_out), LANGUAGE_DOCUMENTS), vocabulary)
    found = documents.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of 64 components, after ten rounds with
    eight centroids."""
    rows, clusters = cluster_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    facts = [(i, c.inertia, c.sha256()) for i, c in enumerate(clusters)]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, centroid_sha256 string")
    inertia = F.lit(sum(c.inertia for c in clusters)).cast("long").alias("inertia")
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", inertia, "centroid_sha256"]
    return rows.join(F.broadcast(facts), "cluster").select(*columns)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. Every seventh one gets the
    next of ten labels first, so that labels and likeness disagree in part."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(_table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)


def pack_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's tokens in sequences of 2048, piece by piece."""
    pieces = pack_documents(_table(spark, folder, "documents"), vocabulary=vocabulary)
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
