"""A content-addressed archive of web records.

An archive is two Parquet tables. ``payloads`` holds each distinct payload once
under its SHA-256; ``records`` holds the exact header block of every record and
the digest of its payload. Original WARC records come back by joining the two.
Payloads are verified against their digest on every read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix.llm.staging import small_side

#: Payloads below this size are always stored as responses of their own.
REVISIT_BYTES = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Line breaks can't end it."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(
    pages: DataFrame,
    out: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per row of ``pages`` to a new archive at ``out``.

    Of records with equal payloads of ``REVISIT_BYTES`` or more, the one with
    the largest ``page_id`` is the response and the others revisit it. Rows
    that share that id are all responses, and a null id is the smallest. A
    null payload counts as empty; a null URL leaves its header out. Other
    columns are not read."""
    spark = pages.sparkSession
    source = pages.select(
        F.col(page_id).cast("long").alias("page_id"),
        F.col(url).alias("url"),
        F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("sha256", F.sha2("payload", 256))
    facts = source.select(
        "page_id", "url", "sha256", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("bytes")
    )
    facts.write.parquet(f"{out}/facts")
    facts = spark.read.parquet(f"{out}/facts")
    owners = facts.groupBy("sha256").agg(F.max("page_id").alias("owner"), F.count(F.lit(1)).alias("records"))
    revisit = (F.col("bytes") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("owner"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.lit(captured)),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("owner")))),
        _field("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("bytes").cast("string"))),
        F.lit("\r\n"),
    )
    facts.join(owners, "sha256").select("page_id", header.alias("header"), "sha256").write.parquet(f"{out}/records")
    held = facts.join(
        owners, (facts["sha256"] == owners["sha256"]) & facts["page_id"].eqNullSafe(owners["owner"])
    ).count()
    distinct = owners.count()
    keys = small_side(owners.select(F.col("sha256").alias("_sha256"), "owner"), distinct)
    stored = source.join(
        keys, (F.col("sha256") == F.col("_sha256")) & F.col("page_id").eqNullSafe(F.col("owner")), "left_semi"
    ).select("sha256", "payload")
    if held > distinct:  # some id owns a payload in several rows
        stored = stored.dropDuplicates(["sha256"])
    stored.write.parquet(f"{out}/payloads")


def _verified(payloads: DataFrame) -> DataFrame:
    broken = F.sha2("payload", 256) != F.col("sha256")
    fail = F.raise_error(F.concat(F.lit("payload differs from its digest "), F.col("sha256")))
    return payloads.withColumn("payload", F.when(broken, fail.cast("binary")).otherwise(F.col("payload")))


def header_field(name: str) -> Column:
    """A field of the stored header block, null if it is absent."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record as archived: ``page_id``, ``record`` (the exact WARC
    bytes) and ``payload`` (the full payload, for revisits too)."""
    records, payloads = spark.read.parquet(f"{path}/records"), _verified(spark.read.parquet(f"{path}/payloads"))
    body = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.join(payloads, "sha256").select(
        "page_id", F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"), "payload"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Every record's ``page_id``, ``payload_bytes``, ``payload_digest``
    (SHA-1), ``record_type`` and ``refers_to``, taken from the rebuilt records."""
    head = F.concat(F.substring_index(F.col("record").cast("string"), "\r\n\r\n", 1), F.lit("\r\n"))
    return read_records(spark, path).withColumn("header", head).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        F.regexp_extract(F.coalesce(header_field("WARC-Refers-To"), F.lit("")), r"<urn:page:(-?\d+)>", 1)
        .try_cast("long")
        .alias("refers_to"),
    )
