"""A web archive that stores every payload once, under its digest.

Two tables make an archive: ``payloads`` maps a SHA-256 digest to bytes, and
``headers`` keeps the exact header of each record with the digest of its payload.  Joining the two
gives the original WARC records back, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import work_dir

MIN_REVISIT_BYTES = 1000
CAPTURED = "1970-01-01T00:00:00Z"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column, digest: Column) -> Column:
    """A stable URN for a page's record, the same on every run."""
    h = F.md5(F.concat_ws(":", page_id.cast("string"), digest).cast("binary"))
    return F.format_string("<urn:uuid:%s-%s-%s-%s-%s>", *[
        F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def write_archive(pages: DataFrame, path: str, captured: str = CAPTURED,
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as an archive below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with the largest id is a
    response record and the others revisit it; smaller payloads are always responses.  A null page
    is an empty payload, and a page without an id always a response.
    """
    records = pages.select("page_id", F.coalesce(F.col("url"), F.lit("")).alias("url"),
                           F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    (records.groupBy("digest").agg(F.max("page_id").alias("owner"), F.first("payload").alias("payload"))
     .write.parquet(f"{path}/payloads"))

    spark = pages.sparkSession
    owners = spark.read.parquet(f"{path}/payloads").select("digest", "owner")
    described = records.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"),
                               F.octet_length("payload").alias("size")).join(owners, "digest")
    revisit = (F.col("size") >= min_revisit_bytes) & (F.col("page_id") < F.col("owner"))
    revisit = F.coalesce(revisit, F.lit(False))
    http = F.format_string("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                           "Content-Length: %d\r\n\r\n", F.col("size"))
    length = F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", "[\\r\\n]", ""),
        F.lit(f"\r\nWARC-Date: {captured}\r\nWARC-Record-ID: "), _record_id(F.col("page_id"), F.col("digest")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: "),
                                 _record_id(F.col("owner"), F.col("digest")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        length.cast("string"), F.lit("\r\n\r\n"), http)
    (described.select("page_id", "digest", F.when(revisit, F.col("owner")).alias("refers_to"),
                      header.alias("header")).write.parquet(f"{path}/headers"))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``digest`` and ``payload``; reading fails if stored bytes no longer match their digest."""
    stored = spark.read.parquet(f"{path}/payloads")
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary"))
    return stored.select("digest", checked.alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record as written: ``page_id`` and its WARC bytes in ``record``."""
    headers = spark.read.parquet(f"{path}/headers")
    payload = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    return headers.join(read_payloads(spark, path), "digest").select(
        "page_id", F.concat(F.col("header").cast("binary"), payload, F.lit(b"\r\n\r\n")).alias("record"))


def record_summary(spark: SparkSession, path: str) -> DataFrame:
    """Type, reference and full payload's size and SHA-1 digest of every record in an archive.

    All of it is read from the rebuilt records; a revisit takes size and digest from the record it
    refers to.  What is read is written to the shared work folder, so records are rebuilt once.
    """
    parts = F.split(F.col("record").cast("string"), "\\r\\n\\r\\n", 3)
    block = F.get("parts", F.lit(2)).cast("binary")
    described = (read_records(spark, path).select("page_id", parts.alias("parts"))
                 .select("page_id", F.get("parts", F.lit(0)).alias("header"),
                         block.substr(F.lit(1), F.octet_length(block) - 4).alias("payload"))
                 .select("page_id", *[F.regexp_extract("header", f"\\r\\n{field}: ([^\\r]+)", 1).alias(name)
                                      for field, name in (("WARC-Type", "record_type"), ("WARC-Record-ID", "record_id"),
                                                          ("WARC-Refers-To", "refers_id"))],
                         F.octet_length("payload").cast("long").alias("payload_bytes"),
                         F.sha1("payload").alias("payload_digest")))
    summary = work_dir(spark, "record_summary", fresh=True)
    described.write.parquet(summary)
    records = spark.read.parquet(summary)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    full = records.where("record_type = 'response'")
    named = full.groupBy(F.col("record_id").alias("refers_id")).agg(
        F.first("page_id").alias("refers_to"), F.first("payload_bytes").alias("payload_bytes"),
        F.first("payload_digest").alias("payload_digest"))
    revisits = (records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
                .join(named, "refers_id", "left"))
    return full.select(*columns, F.lit(None).cast(records.schema["page_id"].dataType).alias("refers_to")).unionAll(
        revisits.select(*columns, "refers_to"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new archive and describe its records as read back."""
    path = work_dir(spark, "web_archive", fresh=True)
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return record_summary(spark, path)
