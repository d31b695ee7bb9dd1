from __future__ import annotations

import gzip
from hashlib import sha256

import pytest

from tests.helpers import values
from tests.llm.corpus import documents, generate_text
from tillwire.llm import queries, warc

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORDS_SCHEMA = "header binary, payload binary"


def record(fields: bytes, block: bytes) -> bytes:
    """Build a synthetic WARC record that mimics third-party crawler output."""
    return b"WARC/1.0\r\n%b\r\ncontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


def stored(spark, path) -> list[bytes]:
    return [
        bytes(raw_record)
        for (raw_record,) in values(warc.read_archive(spark, str(path)), "record")
    ]


def test_archives_edge_cases_and_skewed_payloads_as_responses_and_revisits(
    spark, tmp_path, at_scale
):
    header_like_text = (
        "é" * 40
        + "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:page:1>\r\n\r\n"
    )
    texts = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        generate_text(100_000, 1),
        *[header_like_text] * 30,
    ]
    urls = [None, "", "http://a.example/ b\r\nWARC-Refers-To: <urn:page:9>"] * 13
    rows = [(n - 5, urls[n], html) for n, html in enumerate(texts)]
    documents(
        spark, [*rows, rows[4], rows[6], (None, None, "x")], PAGES_SCHEMA
    ).write.parquet(f"{tmp_path}/pages.parquet")
    expected, first_id_by_payload = [], {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("revisit", original_id)
            if len(payload) >= 100 and original_id != page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref)
        )
    result_df = queries.archived_pages(spark, str(tmp_path))
    assert values(result_df, *result_df.columns) == expected


def test_response_is_well_formed_and_revisit_omits_body(spark, tmp_path):
    pages_df = documents(
        spark,
        [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>")],
        PAGES_SCHEMA,
    )
    warc.archive_pages(pages_df, str(tmp_path), least_revisit_bytes=1)
    response, revisit = (raw_record.decode() for raw_record in stored(spark, tmp_path))
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 9\r\n\r\n"
    assert response == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Date: 1970-01-01T00:00:00Z\r\n"
        "WARC-Target-URI: http://a.example/\r\n"
        f"WARC-Payload-Digest: sha256:{sha256('<p>é</p>'.encode()).hexdigest()}\r\n"
        f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(http_header) + 9}\r\n\r\n"
        f"{http_header}<p>é</p>\r\n\r\n"
    )
    assert (
        revisit.endswith(
            f"Content-Length: {len(http_header)}\r\n\r\n{http_header}\r\n\r\n"
        )
        and "To: <urn:page:1>" in revisit
    )


def test_external_files_round_trip_losslessly_with_deduplicated_payloads(
    spark, tmp_path
):
    image = bytes(range(256)) + b"\r\n\r\n"
    http_content_type = b"Content-Type: application/http"
    revisit_fields = (
        b"WARC-Type: revisit\r\nWARC-Payload-Digest: sha256:"
        + sha256(image).hexdigest().encode()
    )
    records = [
        record(b"warc-type:warcinfo\r\nX-Odd: \xff\xfe", b""),
        *[
            record(
                b"WARC-Type: response\r\n" + http_content_type,
                b"HTTP/1.0 200 OK\r\n\r\n" + image,
            )
        ]
        * 2,
        record(b"WARC-Type: resource", image),
        record(revisit_fields, b""),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[2:])))
    warc.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/*.warc*"), f"{tmp_path}/archive"
    )
    assert stored(spark, tmp_path / "archive") == sorted(records)
    assert values(spark.read.parquet(f"{tmp_path}/archive/payloads"), "payload") == [
        (b"",),
        (image,),
    ]
    archive_df = warc.read_archive(spark, f"{tmp_path}/archive")
    assert values(archive_df, "payload") == [(b"",), *[(image,)] * 4]
    warc.write_warc_files(
        archive_df.coalesce(1).sortWithinPartitions("record"), f"{tmp_path}/export"
    )
    assert next((tmp_path / "export").glob("part-*")).read_bytes() == b"".join(
        sorted(records)
    )


def test_payload_digest_mismatch_raises_on_write_and_read(spark, tmp_path):
    # Both the incorrect digest and the corrupt payload are synthetic.
    header = (
        b"WARC/1.1\r\nWARC-Payload-Digest: sha256:%b\r\nContent-Length: 4\r\n\r\n"
        % (b"0" * 64)
    )
    with pytest.raises(Exception, match="does not have its declared digest"):
        warc.archive_records(
            documents(spark, [(header, b"text")], RECORDS_SCHEMA), f"{tmp_path}/refused"
        )
    digest = sha256(b"text").digest()
    spark.createDataFrame(
        [(header, digest)], "header binary, digest binary"
    ).write.parquet(f"{tmp_path}/headers")
    spark.createDataFrame(
        [(digest, b"tExt")], "digest binary, payload binary"
    ).write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="lost or damaged"):
        stored(spark, tmp_path)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.archive_pages(documents(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert stored(spark, tmp_path) == []
