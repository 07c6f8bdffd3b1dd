"""A web archive that stores every payload once.

Crawls fetch the same bytes again and again. The archive keeps two tables: payloads,
one row for each SHA-256 digest, and records, the exact header block of every WARC
record with the digest of its payload. Joining them gives each record back byte by
byte. Digests are verified against the stored bytes when the archive is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.frames import source
from cinelake.session import new_work_dir

#: Shorter payloads are written as full responses even if they repeat.
LEAST_REVISIT = 1_000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EPOCH = "1970-01-01T00:00:00Z"


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def _header(kind: Column, refers_to: Column) -> Column:
    """The header block of a WARC/1.1 record, up to and including its empty line."""
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), _urn(F.col("page_id"))),
        F.lit(f"WARC-Date: {_EPOCH}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(kind == "revisit", F.concat(F.lit(f"WARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: "), _urn(refers_to))),
        F.concat(F.lit("Content-Length: "), F.when(kind == "revisit", F.lit(0)).otherwise(F.col("bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, path: str) -> None:
    """Archive pages (page_id, url, html) under a new folder.

    A null html is an empty payload. Of equal payloads of at least ``LEAST_REVISIT``
    bytes, the page with the largest id is the response and all others revisit it; null
    ids come last. Rows that repeat exactly give repeated records.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    fetched = pages.select("page_id", "url", body.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    newest = fetched.groupBy("sha256").agg(F.max("page_id").alias("newest"))

    # One page per digest brings the bytes; only rows that repeat an id and its payload can still be double. Both steps
    # use the same two plain columns, so the payloads move once.
    bearer = F.coalesce(F.col("page_id").cast("string"), F.lit("none")).alias("bearer")
    chosen = fetched.select("sha256", bearer, "payload")
    wanted = newest.select("sha256", F.coalesce(F.col("newest").cast("string"), F.lit("none")).alias("bearer"))
    chosen = chosen.join(wanted.hint("shuffle_hash"), ["sha256", "bearer"], "left_semi").dropDuplicates(["sha256", "bearer"])
    chosen.select("sha256", "payload").write.parquet(f"{path}/payloads")

    records = fetched.select("page_id", "url", "sha256", F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("bytes")).join(newest, "sha256")
    revisit = (F.col("bytes") >= LEAST_REVISIT) & ~F.col("page_id").eqNullSafe(F.col("newest"))
    kind = F.when(revisit, "revisit").otherwise("response")
    records.select("page_id", "sha256", _header(kind, F.col("newest")).alias("header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its payload: (page_id, header, payload, payload_bytes, payload_sha1).

    Fails on a payload whose bytes no longer match their digest.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("sha256")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256"))))
    payloads = payloads.select(sound.alias("sha256"), "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_sha1"))
    return spark.read.parquet(f"{path}/records").join(payloads, "sha256").drop("sha256")


def record_bytes(archive: DataFrame) -> DataFrame:
    """(page_id, record): the original WARC records, ready to be written one after another."""
    revisit = header_field(F.col("header"), "WARC-Type") == "revisit"
    content = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    return archive.select("page_id", F.concat(F.col("header").cast("binary"), content, F.lit(b"\r\n\r\n")).alias("record"))


def header_field(header: Column, name: str) -> Column:
    """The value of a named field, or null."""
    return F.nullif(F.regexp_extract(header, rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and report how each page was stored."""
    path = new_work_dir(spark, "archive")
    write_archive(source(spark, folder, "pages"), path)
    header = F.col("header")
    refers_to = F.regexp_extract(F.coalesce(header_field(header, "WARC-Refers-To"), F.lit("")), r"page:(-?\d+)", 1)
    return read_archive(spark, path).select(
        "page_id",
        "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"),
        header_field(header, "WARC-Type").alias("record_type"),
        F.nullif(refers_to, F.lit("")).cast("long").alias("refers_to"),
    )
