"""A content-addressed archive of web pages that gives back exact WARC records.

Every page becomes a WARC record.  The archive keeps two tables: ``payloads``
holds each distinct payload once, under its SHA-256 digest, and ``headers`` holds
the exact header bytes of every record with the digest of its payload.  A join
of the two restores the records.  Of pages with equal payloads the one with the
smallest id is a ``response`` record; the others are ``revisit`` records that
refer to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.llm.common import read
from tiertext.session import work_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 digest in base 32, as WARC digests are written."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write pages with columns page_id, url and html as an archive under the new ``path``.

    Null html is an empty payload, a null url an empty target.  Payloads smaller
    than ``least_bytes`` are never revisits.  Every row gives a record, also one that
    repeats a page_id; rows with equal page_id and payload are all responses.
    ``WARC-Date`` is the time of writing.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    # The digests are made once; only ids and digests are shuffled to find each payload's first page.
    keyed = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                         F.octet_length(payload).cast("long").alias("size"), F.sha2(payload, 256).alias("key"),
                         base32_sha1(payload).alias("sha1"))
    firsts = keyed.groupBy("key").agg(F.min("page_id").alias("first_page"))
    joined = keyed.join(firsts, "key")
    revisit = (F.col("size") >= least_bytes) & (F.col("page_id") > F.col("first_page"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Target-URI: "), F.col("url"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), _record_id(F.col("first_page")), F.lit(f"\r\nWARC-Profile: {PROFILE}"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size")), F.lit("\r\n\r\n"), http)
    joined.select("page_id", "key", F.encode(head, "UTF-8").alias("header")).write.parquet(f"{path}/headers")
    # Equal keys mean equal payloads, so it doesn't matter which page's bytes are stored.
    pages.select(F.sha2(payload, 256).alias("key"), payload.alias("payload")).dropDuplicates(["key"]).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str, **columns: Column) -> DataFrame:
    """The records of an archive: page_id, header, and the payload it was made from.

    ``columns`` names what to give instead of the whole payload, as expressions of the
    column ``payload``.  They are worked out where the payloads lie, which are then not shuffled.
    Every payload is checked against its digest; a damaged one raises an error.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("key"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("key"))))
    wanted = [c.alias(name) for name, c in (columns or {"payload": F.col("payload")}).items()]
    return spark.read.parquet(f"{path}/headers").join(payloads.select("key", sound.alias("payload")).select("key", *wanted), "key").drop("key")


def warc_record(header: Column, payload: Column) -> Column:
    """The exact bytes of a record; a revisit's block ends with its HTTP header."""
    block = F.when(header_field(header, "WARC-Type") == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(header, block, F.lit(b"\r\n\r\n"))


def header_field(header: Column, name: str) -> Column:
    """Value of a field in a record's header, null if it has none."""
    return F.nullif(F.regexp_extract(F.decode(header, "UTF-8"), f"\r\n{name}: ([^\r\n]*)", 1), F.lit(""))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list its records."""
    path = work_path(spark, "web-archive")
    write_archive(read(spark, data_dir, "pages"), path)
    refers_to = F.regexp_extract(header_field(F.col("header"), "WARC-Refers-To"), "<urn:page:(-?[0-9]+)>", 1)
    records = read_archive(spark, path, payload_bytes=F.octet_length("payload").cast("long"), payload_digest=base32_sha1(F.col("payload")))
    return records.select(
        "page_id", "payload_bytes", "payload_digest",
        header_field(F.col("header"), "WARC-Type").alias("record_type"), refers_to.try_cast("long").alias("refers_to"))
