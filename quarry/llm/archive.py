"""A content-addressed archive of web captures.

An archive is two tables. ``payloads`` keeps the bytes of each distinct payload once,
under their SHA-256. ``records`` keeps one row per capture: its exact WARC and HTTP
header text and the address of its payload. Original records are rebuilt by joining the
two; every payload is hashed again when it is read, so a damaged one is found.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000  # smaller payloads are cheaper to repeat than to refer to
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Archive(NamedTuple):
    records: DataFrame  # page_id, address, header
    payloads: DataFrame  # address, payload


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks in a value are escaped."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def build(pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z") -> Archive:
    """Archive the ``html`` of every page as one record.

    Of captures with equal payloads of at least 1000 bytes, the one with the largest
    page_id is a full response and the others are revisits of it. A null html is an empty
    payload, a null url has no target line, and a row given twice has two records.
    """
    body = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    facts = body.select(
        "page_id", "url", F.sha2("payload", 256).alias("address"), F.sha1("payload").alias("sha1"),
        F.octet_length("payload").alias("n"),
    )
    latest = facts.where(F.col("n") >= REVISIT_BYTES).groupBy("address").agg(F.max("page_id").alias("latest"))
    named = facts.join(latest, "address", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("latest"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
        F.col("n").cast("string"), F.lit("\r\n\r\n"),
    )
    block = F.length(http) + F.when(revisit, 0).otherwise(F.col("n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Profile", F.when(revisit, _PROFILE)),
        _line("WARC-Refers-To", F.when(revisit, _record_id(F.col("latest")))),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", block.cast("string")),
        F.lit("\r\n"), http,
    )
    return Archive(
        named.select("page_id", "address", header.alias("header")),
        body.select(F.sha2("payload", 256).alias("address"), "payload").dropDuplicates(["address"]),
    )


def write(archive: Archive, folder: str) -> None:
    """Write both tables; the folder must not hold an archive yet."""
    archive.records.write.parquet(f"{folder}/records")
    archive.payloads.write.parquet(f"{folder}/payloads")


def read(spark: SparkSession, folder: str) -> Archive:
    return Archive(spark.read.parquet(f"{folder}/records"), spark.read.parquet(f"{folder}/payloads"))


def header_field(name: str) -> Column:
    """Value of a record's header line, null if it has none."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def inventory(archive: Archive) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every record.

    Sizes and digests are taken from the stored bytes. A payload that no longer matches
    its address or a record's own digest line stops the job.
    """
    stored = archive.payloads.select(
        "address", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), F.sha2("payload", 256).alias("_found"),
    )
    intact = (F.col("_found") == F.col("address")) & (
        F.concat(F.lit("sha1:"), F.col("payload_digest")) == header_field("WARC-Payload-Digest")
    )
    digest = F.when(intact, F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("damaged or missing payload "), F.col("address")))
    )
    return archive.records.join(stored, "address", "left").select(
        "page_id", "payload_bytes", digest.alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        F.regexp_extract(header_field("WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1).cast("bigint").alias("refers_to"),
    )


def warc_records(archive: Archive) -> DataFrame:
    """``page_id, record``: the bytes of every original WARC record."""
    full = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return archive.records.join(archive.payloads, "address").select(
        "page_id", F.concat(F.encode("header", "UTF-8"), full, F.lit(b"\r\n\r\n")).alias("record")
    )
