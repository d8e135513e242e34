"""Streaming load of newly arriving archive files.

Each new file of raw lines is parsed, lines without a short ID and
unparseable lines go to quarantine, lines whose short ID is in the merged
set are dropped (a stream-static join), and the rest are cleaned and
appended. The file source's checkpoint remembers which files were read;
every micro-batch writes its output to a folder named by its batch ID,
replacing what an earlier attempt of the same batch wrote, so a restart
from the checkpoint adds no row twice. Records are not deduplicated in the
stream: one row per kept line. Keeping one row per ID is a batch step on
the output (``operators.dedup.one_row_per_id``).

Suits append-only drops. A file rewritten in place is not noticed by the
file source; reload such files with the batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scholarsnap.plans.entities import spec
from scholarsnap.plans.load import HELPER_COLUMNS, classify, rejects
from scholarsnap.schemas import RAW_LINES_DDL
from scholarsnap.sources.lines import entity_glob, parse_lines


# Size of the files that a batch takes, about.
BATCH_BYTES = 4 << 30


def read_new_lines(spark: SparkSession, source: str, fmt: str = "parquet", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of raw lines from files arriving under ``source``. A batch
    takes files of about ``batch_bytes`` together, at least one.

    ``fmt="parquet"``: files of raw-line rows ``(entity, source_file,
    line_no, line)``. ``fmt="text"``: gzipped JSON Lines archives laid out
    as ``<entity>/<directory>/<name>.gz``; ``source_file`` is the path below
    ``source`` and ``line_no`` is null.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    if fmt == "parquet":
        return reader.schema(RAW_LINES_DDL).parquet(source)
    if fmt == "text":
        raw = reader.text(f"{source.rstrip('/')}/{entity_glob()}/*/*.gz")
        rel = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+/[^/]+)$", 1)
        return raw.select(
            F.split(rel, "/").getItem(0).alias("entity"),
            rel.alias("source_file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("value").alias("line"),
        )
    raise ValueError("fmt must be 'parquet' or 'text'")


def start_stream_load(
    lines: DataFrame,
    merged_ids: DataFrame | None,
    out_dir: str,
    checkpoint: str,
    entity: str = "works",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming load of ``entity`` lines into ``out_dir``:
    ``records/`` (cleaned rows with ``source_file`` and ``line_no``) and
    ``quarantine/`` (rejects with file, line and reason). Lines that are not
    one object or lack an ID are rejected; a value of the wrong type is null."""
    s = spec(entity)
    out_dir = out_dir.rstrip("/")
    parsed = parse_lines(lines.where(F.col("entity") == entity), entity, declared=[])
    classified = classify(parsed, merged_ids if s.has_merged_ids else None)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            kept = (
                batch.where(F.col("_disposition") == "kept")
                .withColumn("id", F.col("_key"))
                .withColumn("line_no", F.col("_line_no"))
            )
            kept = s.cleaner(kept.drop(*[c for c in HELPER_COLUMNS if c in kept.columns]))
            kept.write.mode("overwrite").parquet(f"{out_dir}/records/batch={batch_id}")
            rejects(batch, entity).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = classified.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_output(spark: SparkSession, out_dir: str, part: str = "records") -> DataFrame:
    """Rows written by the streaming load so far (``records`` or
    ``quarantine``)."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{part}")
