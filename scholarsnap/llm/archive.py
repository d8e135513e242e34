"""A content-addressed archive of web pages in WARC form.

Payload bytes are stored once, under their SHA-256. The headers of every
record are stored apart, exactly as they stand in a WARC file. Joined by
address, the two give back each record byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .marks import marks, with_mark
from .storage import stored

# Payloads of fewer bytes are recorded again instead of being referred to.
REVISIT_BYTES = 1000
_END = "\r\n"


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _header(captured: str) -> Column:
    """WARC and HTTP header of the columns page_id, url, digest, bytes and
    refers_to. A revisit has no payload, so its length is that of the HTTP
    header."""
    revisit = F.col("revisit")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.col("bytes").cast("string"),
        F.lit(_END * 2),
    )
    address = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]+", "%20")
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    fields = [
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _urn(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _urn(F.col("refers_to")))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    return F.encode(F.concat(F.concat_ws(_END, F.lit("WARC/1.1"), *fields), F.lit(_END * 2), http), "UTF-8")


def write_archive(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) in a new folder ``path``.

    Of records with equal payloads of at least ``REVISIT_BYTES``, the one with
    the largest page ID is the response and the others are revisits of it;
    rows that repeat that ID are responses too. A null page has an empty
    payload; a null ID is never the largest unless there is no other."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("address", F.unhex(F.sha2("payload", 256)))
    digest, size = F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("bytes")
    records = stored(pages.select("page_id", "url", "address", digest, size), "page-records")

    shared = records.groupBy("address").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1")
    shared = stored(shared, "shared-payloads")
    records = records.join(shared, "address", "left")
    revisit = F.coalesce((F.col("bytes") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("latest")), F.lit(False))
    records = records.withColumn("revisit", revisit & F.col("n").isNotNull())
    records = records.withColumn("refers_to", F.when(F.col("revisit"), F.col("latest")))
    records.select("address", "revisit", _header(captured).alias("header")).write.parquet(f"{path}/headers")

    hashed = F.xxhash64("address")
    pages = with_mark(pages.select("address", "payload"), hashed, marks(shared.select(hashed.alias("hash"))))
    once = pages.where("__marked").groupBy("address").agg(F.first("payload").alias("payload"))
    pages.where("NOT __marked").drop("__marked").unionByName(once).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``header``, ``payload`` and ``record`` of every archived record. The
    record is the one that a WARC file holds, without a payload for revisits.
    Fails on a payload that doesn't fit its address."""
    payloads = spark.read.schema("address binary, payload binary").parquet(f"{path}/payloads")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("address")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.hex("address"))).cast("binary")
    payloads = payloads.select("address", F.when(intact, F.col("payload")).otherwise(damaged).alias("payload"))
    headers = spark.read.schema("address binary, revisit boolean, header binary").parquet(f"{path}/headers")
    body = F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat("header", body, F.lit((_END * 2).encode()))
    return headers.join(payloads, "address").select("header", "payload", record.alias("record"))


def header_field(name: str) -> Column:
    """A field of the WARC header in the column ``header``; null if absent."""
    value = F.regexp_extract(F.decode("header", "UTF-8"), rf"(?m)^{name}: (.*)$", 1)
    return F.nullif(value, F.lit(""))


def page_of(name: str) -> Column:
    """The page ID in a field that names a record."""
    return F.nullif(F.regexp_extract(header_field(name), r"^<urn:page:(.*)>$", 1), F.lit("")).cast("long")
