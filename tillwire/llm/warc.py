"""A content-addressed archive of WARC records.

A record consists of its ``header`` (the raw WARC fields and any HTTP headers), its ``payload`` and two CRLFs. An
archive is a directory with two tables: ``headers`` has one row per record, and ``payloads`` holds the deduplicated
payloads, keyed by SHA-256. Reading joins the tables, verifies every payload's digest and restores the original bytes.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.llm.bloom import might_contain
from tillwire.llm.texts import CHUNK_BYTES, lower_hex
from tillwire.operators.joins import salted_join
from tillwire.session import register_pickle_by_value
from tillwire.sources.scratch import ScratchDir

# Constants defined by the WARC 1.1 standard.
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
BLANK_LINE = "\r\n\r\n"

_PAGE_URN = "urn:page:"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_HEADERS_SCHEMA = "header binary, digest binary"
_PAYLOADS_SCHEMA = "digest binary, payload binary"


def extract_warc_fields(record: Column | str) -> Column:
    """Extract the WARC fields from the start of a record or header, as text."""
    record = F.col(record) if isinstance(record, str) else record
    return F.make_valid_utf8(F.substring_index(record.cast("string"), BLANK_LINE, 1))


def field(fields: Column | str, name: str) -> Column:
    """Return a field's value from the output of ``extract_warc_fields``, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(fields, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def parse_page_id(record_id: Column) -> Column:
    """Parse the page id from a record id generated by ``archive_pages``; return null for any other record id."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("bigint")


def _sha256(payload: Column | str) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _is_revisit() -> Column:
    return field(extract_warc_fields("header"), "WARC-Type").eqNullSafe("revisit")


def _build_page_header(captured_at: datetime) -> Column:
    """Build a header from ``page_id``, ``url``, ``digest`` and ``size``. A non-null ``refers_to`` marks a revisit."""
    is_revisit = F.isnotnull("refers_to")
    http_header = F.concat(F.lit(_HTTP_HEADER_PREFIX), "size", F.lit(BLANK_LINE))
    target_uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        target_uri = F.replace(
            target_uri, F.lit(character), F.lit(f"%{ord(character):02X}")
        )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit(f"<{_PAGE_URN}"), "page_id", F.lit(">")),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), lower_hex("digest")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.concat(F.lit(f"<{_PAGE_URN}"), "refers_to", F.lit(">")),
        "Content-Type": F.lit(HTTP_RESPONSE),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat(
        F.concat_ws("\r\n", F.lit(VERSION), *lines), F.lit(BLANK_LINE), http_header
    ).cast("binary")


def _write_payloads(
    payloads: DataFrame, duplicate_digests: DataFrame, path: str
) -> None:
    """Deduplicate and write the payloads. Only those whose digest may be in ``duplicate_digests`` are shuffled."""
    hashed = payloads.select(_sha256("payload").alias("digest"), "payload")
    maybe_duplicate = might_contain(duplicate_digests, "digest")
    deduplicated = hashed.filter(~maybe_duplicate).union(
        hashed.filter(maybe_duplicate).distinct()
    )
    deduplicated.write.parquet(f"{path}/payloads", compression="zstd")


def archive_pages(
    pages: DataFrame,
    path: str,
    least_revisit_bytes: int = 100,
    captured_at: datetime = datetime(1970, 1, 1),
) -> None:
    """Write a new archive with one record per page (``page_id``, ``url``, ``html``).

    Among pages with identical payloads of at least ``least_revisit_bytes``, the one with the lowest id is written as
    a response and the others as revisits of it. Smaller pages are always responses, but their payloads are still
    deduplicated.

    A null ``html`` is treated as empty, and a null or empty ``url`` becomes ``about:blank``. Whitespace in a URL is
    percent-encoded to prevent header injection. Duplicate rows and rows without an id are dropped.

    Args:
        captured_at: the UTC capture time for all records, since pages have no timestamp.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.filter("page_id IS NOT NULL").select("page_id", "url", payload)
    metadata = pages.select(
        "page_id",
        "url",
        _sha256("payload").alias("digest"),
        F.length("payload").alias("size"),
    )
    with ScratchDir(pages.sparkSession) as scratch:
        captures = scratch.keep(metadata.groupBy(*metadata.columns).count())
        groups = captures.groupBy("digest").agg(
            F.min("page_id").alias("first_id"), F.sum("count").alias("copies")
        )
        duplicate_digests = scratch.keep(groups.filter("copies > 1"))
        _write_payloads(pages, duplicate_digests, path)
        is_revisit = (F.col("size") >= least_revisit_bytes) & (
            F.col("first_id") < F.col("page_id")
        )
        joined = salted_join(captures, duplicate_digests, ["digest"], "page_id", "left")
        joined = joined.withColumn("refers_to", F.when(is_revisit, F.col("first_id")))
        joined.select(
            _build_page_header(captured_at).alias("header"), "digest"
        ).write.parquet(f"{path}/headers")


def archive_records(records: DataFrame, path: str) -> None:
    """Write a new archive from arbitrary records (``header``, ``payload``). The input must be cheap to recompute.

    A null payload is treated as empty, rows without a header are dropped, and duplicate records are preserved. A
    revisit is linked to its payload if it declares a hexadecimal SHA-256. The job fails if any other record declares
    a SHA-256 that does not match its payload.
    """
    records = records.filter("header IS NOT NULL").select(
        "header", F.coalesce("payload", F.lit(b"")).alias("payload")
    )
    declared_hex = F.regexp_extract(
        field(extract_warc_fields("header"), "WARC-Payload-Digest"),
        r"(?i)^sha256:([0-9a-f]{64})$",
        1,
    )
    declared_digest = F.unhex(F.nullif(declared_hex, F.lit("")))
    actual_digest = _sha256("payload")
    mismatch_error = F.raise_error(
        F.concat(F.lit("a payload does not have its declared digest "), declared_hex)
    )
    revisit_digest = F.when(
        _is_revisit() & (F.length("payload") == 0),
        F.coalesce(declared_digest, actual_digest),
    )
    digest = revisit_digest.when(
        declared_digest != actual_digest, mismatch_error
    ).otherwise(actual_digest)
    with ScratchDir(records.sparkSession) as scratch:
        headers = scratch.keep(
            records.select(
                "header", digest.alias("digest"), actual_digest.alias("held")
            )
        )
        duplicate_digests = (
            headers.groupBy(F.col("held").alias("digest")).count().filter("count > 1")
        )
        _write_payloads(records, scratch.keep(duplicate_digests), path)
        headers.drop("held").write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record: its original bytes as ``record``, its full ``payload`` and its verified ``digest``.

    A revisit gets the payload of the record it refers to, or null if that record is not in the archive. The job fails
    if any other payload is missing, or if a payload does not match its digest.
    """
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{path}/headers")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    integrity_error = F.raise_error(
        F.concat(F.lit("the archive has lost or damaged the payload "), F.hex("digest"))
    )
    verified_payload = F.when(
        _sha256("payload") == F.col("digest"), F.col("payload")
    ).otherwise(integrity_error)
    joined = salted_join(
        headers,
        payloads.withColumn("payload", verified_payload),
        ["digest"],
        "header",
        "left",
    )
    # Content-Length shows whether the original record included the payload, since a revisit may omit it.
    fields = F.substring_index(F.col("header").cast("string"), BLANK_LINE, 1)
    http_header_length = F.length("header") - F.octet_length(fields) - len(BLANK_LINE)
    is_header_only = (
        field(extract_warc_fields("header"), "Content-Length").try_cast("bigint")
        == http_header_length
    )
    body = F.when(is_header_only, F.lit(b"")).otherwise(
        F.coalesce("payload", integrity_error)
    )
    return joined.select(
        F.concat("header", body, F.lit(BLANK_LINE.encode())).alias("record"),
        "payload",
        "digest",
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to a new directory as standard uncompressed WARC files, one per partition."""
    without_terminator = F.substring("record", 1, F.length("record") - len(BLANK_LINE))
    records.select(without_terminator.cast("string")).write.text(
        path, lineSep=BLANK_LINE
    )


def _split_records(stream: BinaryIO) -> Iterator[dict[str, bytes]]:
    separator = BLANK_LINE.encode()
    while fields := stream.readline():
        while (
            fields.startswith(b"WARC/")
            and not fields.endswith(separator)
            and (line := stream.readline())
        ):
            fields += line
        length_match = re.search(
            rb"\r\ncontent-length:[ \t]*(\d+)", fields, re.IGNORECASE
        )
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(separator)) != separator:
            raise ValueError(f"a WARC record is malformed or cut off: {fields[:200]!r}")
        is_http = (
            re.search(
                rb"\r\ncontent-type:[ \t]*application/http", fields, re.IGNORECASE
            )
            and separator in block
        )
        payload_offset = block.index(separator) + len(separator) if is_http else 0
        yield {
            "header": fields + block[:payload_offset],
            "payload": block[payload_offset:],
        }


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``header`` and ``payload`` from plain or gzipped WARC files. A malformed file fails the job.

    A task loads one raw file into memory, which Spark limits to 2 GB, and decompresses and parses it in batches.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for content in (file.as_py() for batch in batches for file in batch["content"]):
            stream = (
                gzip.open(io.BytesIO(content))
                if content.startswith(b"\x1f\x8b")
                else io.BytesIO(content)
            )
            for record in _split_records(stream):
                records.append(record)
                buffered_bytes += sum(map(len, record.values()))
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    register_pickle_by_value()
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse_files, "header binary, payload binary")
