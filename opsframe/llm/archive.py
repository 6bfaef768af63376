"""Content-addressed web archive.

Each distinct payload is stored once, under its SHA-256 digest; record headers are stored apart,
byte for byte as they stand in a WARC file. Joining both on the digest gives the records back.
Of records with equal payloads, the one with the largest id is the ``response`` and the others
are ``revisit`` records that refer to it. When an archive is read, each payload is hashed again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_header(id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """The header block of one record, with the empty line that ends it."""
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if id is None else id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if url is not None:
        # A header value ends at a line break, so any in an address are percent-encoded.
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join([*lines, f"Content-Length: {0 if refers_to is not None else size}", "", ""]).encode()


def write_archive(pages: DataFrame, target: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", id: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write ``target/payloads`` and ``target/headers`` for all rows; a null payload is empty.

    Payloads under ``min_bytes`` bytes are always responses. A row that repeats both id and
    payload of another is written like it, as one more header. A null id never is the response
    of others.
    """
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "utf-8")
    rows = pages.select(F.col(id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Equal payloads are reduced to one in each task before they are shuffled.
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{target}/payloads")
    light = rows.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("size"), F.unhex(F.sha1("payload")).alias("sha1"))
    leaders = light.groupBy("digest").agg(F.max("page_id").alias("leader"))

    def headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [
                record_header(r["page_id"], r["url"], base64.b32encode(r["sha1"]).decode(), r["size"], r["refers_to"], date)
                for r in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("digest"), pa.array(made, pa.binary())], ["page_id", "digest", "header"])

    revisits = (F.col("size") >= min_bytes) & (F.col("leader").isNotNull()) & ~F.col("page_id").eqNullSafe(F.col("leader"))
    typed = light.join(leaders, "digest").withColumn("refers_to", F.when(revisits, F.col("leader"))).drop("leader")
    typed.mapInArrow(headers, "page_id long, digest string, header binary").write.parquet(f"{target}/headers")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """All stored payloads; the job fails if one does not match its digest."""
    stored = spark.read.parquet(f"{path}/payloads")
    intact = F.sha2("payload", 256) == F.col("digest")
    return stored.withColumn("payload", F.when(intact, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")))


def header_field(name: str):
    """The value of a header line, or null."""
    value = F.regexp_extract(F.decode("header", "utf-8"), rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, ``digest``, ``header`` and, parsed from it, ``record_type``, ``url``,
    ``payload_digest`` and ``refers_to``."""
    return spark.read.parquet(f"{path}/headers").select(
        "page_id", "digest", "header", header_field("WARC-Type").alias("record_type"), header_field("WARC-Target-URI").alias("url"),
        F.substring_index(header_field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        F.regexp_extract(header_field("WARC-Refers-To"), r"(-?\d+)>$", 1).cast("long").alias("refers_to"),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records with their payload and ``record``, the bytes of the record in a WARC file."""
    end = F.lit(b"\r\n\r\n")
    whole = F.when(F.col("record_type") == "revisit", F.concat("header", end)).otherwise(F.concat("header", "payload", end))
    return read_headers(spark, path).join(read_payloads(spark, path), "digest").withColumn("record", whole)
