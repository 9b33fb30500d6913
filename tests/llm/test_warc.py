"""Tests that derived WARC records reference their source response. Pages are synthetic; some records are deliberately corrupt."""

import base64
import gzip
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from orderloom.llm.html_text import parse_html
from orderloom.llm.warc import derive_records, read_archives, write_archives
from orderloom.llm.warc_records import parse_record
from tests.comparing import assert_rows_equal

PAGE = """<!DOCTYPE html><html><head><meta name="author" content='A &amp; B'><title> Caf&eacute;
menu</title><script>var t = "</p>";</script><style>p { margin: 0 }</style></head><body><!-- <p>hidden</p> -->
<h1>Tea</h1><p>Gr<b>ü</b>n, 1 < 2<br><A HREF="/more?a=1&amp;b=2" title="a > b">more</A><img src=pot.png></body>"""
TEXT = "Café menu\nTea\nGrün, 1 < 2\nmore"
HTML = "Content-Type: text/html"
CHUNKED = f"{HTML}\r\nTransfer-Encoding: chunked"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    name, body, http_headers=HTML, status="200 OK", warc_type="response", payload=None
):
    block = f"HTTP/1.1 {status}\r\n{http_headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{name}>\r\n"
        "WARC-Date: 2020-02-03T04:05:06Z\r\n"
        f"WARC-Target-URI: http://example.org/{name}\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(payload or body)}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def run_derive_records(spark, records):
    records_df = spark.createDataFrame(
        [(record,) for record in records], "record binary"
    )
    return derive_records(
        records_df.withColumns({"fault": F.lit("extra"), "warc_type": F.lit("extra")})
    )


def test_derived_records_preserve_source_ids_headers_and_digests(spark):
    source = response(
        "tea",
        PAGE.encode(),
        f"{HTML}\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nX-Note: one\r\n two",
    )
    metadata, conversion = run_derive_records(spark, [source]).collect()
    original = parse_record(source)
    for row in (metadata, conversion):
        record = parse_record(row.record)
        assert record["WARC-Refers-To"] == row.refers_to == "<urn:test:tea>"
        assert record["WARC-Block-Digest"] == row.block_digest == sha1(record.body)
        assert (
            record["WARC-Refers-To-Payload-Digest"]
            == row.source_payload_digest
            == sha1(PAGE.encode())
        )
        assert (
            record["WARC-Refers-To-Block-Digest"]
            == row.source_block_digest
            == sha1(original.body)
        )
        assert all(
            record[name] == original[name] for name in ("WARC-Date", "WARC-Target-URI")
        )
    assert parse_record(conversion.record).body.decode() == TEXT
    assert (
        parse_record(conversion.record)["WARC-Metadata-Record-ID"]
        == metadata.record_id
        != conversion.record_id
    )

    envelope = json.loads(parse_record(metadata.record).body)["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(original.headers)
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a=1", "b=2"],
        "X-Note": "one two",
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {
            "Title": "Café menu",
            "Metas": [{"name": "author", "content": "A & B"}],
        },
        "Links": [
            {"path": "A@/href", "url": "/more?a=1&b=2"},
            {"path": "IMG@/src", "url": "pot.png"},
        ],
    }


# Maps each case name to (record, expected fault, expected extracted text).
CASES = {
    "latin": (
        response("latin", "<p>Grün".encode("latin-1"), f"{HTML}; charset=ISO-8859-1"),
        None,
        "Grün",
    ),
    "meta": (
        response(
            "meta",
            "<meta charset=koi8-r>чай".encode("koi8-r"),
            f"{HTML}; charset=nothing",
        ),
        None,
        "чай",
    ),
    "utf16": (response("utf16", "<p>Grün".encode("utf-16")), None, "Grün"),
    "invalid": (response("invalid", b"a\xffb"), None, "a\ufffdb"),
    "zipped": (
        response(
            "zipped", gzip.compress(b"<p>tea"), f"{HTML}\r\nContent-Encoding: gzip"
        ),
        None,
        "tea",
    ),
    "chunked": (
        response(
            "chunked", b"2\r\nte\r\n1;x\r\na\r\n0\r\n\r\n", CHUNKED, payload=b"tea"
        ),
        None,
        "tea",
    ),
    "plain": (
        response("plain", b"a\r\n\r\nWARC/1.0\n<b>", "Content-Type: text/plain"),
        None,
        "a\r\n\r\nWARC/1.0\n<b>",
    ),
    "empty": (response("empty", b""), None, ""),
    "long": (response("long", b"<p>tea" * 200_000), None, "\n".join(["tea"] * 200_000)),
    "image": (response("image", b"\x89PNG", "Content-Type: image/png"), None, None),
    "missing": (response("missing", b"<p>gone", status="404 Not Found"), None, None),
    "unzipped": (
        response("unzipped", b"\xff<p>", f"{HTML}\r\nContent-Encoding: gzip"),
        "damaged_content",
        None,
    ),
    "altered": (
        response("altered", b"<p>tea").replace(b"<p>tea", b"<p>sea"),
        "block_digest_mismatch",
        None,
    ),
    "swapped": (
        response("swapped", b"<p>tea", payload=b"other"),
        "payload_digest_mismatch",
        None,
    ),
}


def test_derives_metadata_for_all_responses_and_conversions_for_valid_text(spark):
    rows = run_derive_records(
        spark, [record for record, _, _ in CASES.values()]
    ).collect()
    for name, (_, fault, text) in CASES.items():
        rows_by_type = {
            row.warc_type: row for row in rows if row.refers_to == f"<urn:test:{name}>"
        }
        assert rows_by_type["metadata"].fault == fault, name
        assert (
            parse_record(rows_by_type["conversion"].record).body.decode()
            if "conversion" in rows_by_type
            else None
        ) == text, name


def test_flags_malformed_records_and_skips_non_responses(spark):
    records = [
        None,
        b"",
        b"junk",
        response("cut", b"<p>tea")[:-8],
        response("asked", b"", warc_type="request"),
    ]
    expected = [(None, "not_a_record")] * 3 + [(None, "truncated_block")]
    assert_rows_equal(
        run_derive_records(spark, records).select("record", "fault"), expected
    )
    assert run_derive_records(spark, []).isEmpty()


def test_duplicate_responses_produce_identical_records(spark):
    derived_rows = run_derive_records(spark, [response("tea", b"tea")]).collect()
    assert_rows_equal(
        run_derive_records(spark, [response("tea", b"tea")] * 2), derived_rows * 2
    )


def test_reads_corrupt_archives_and_round_trips_derived_records(spark, tmp_path):
    records = [record for record, _, _ in CASES.values()]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(
        b"".join([*records[:3], b"junk\r\n", *records[3:8]])
    )
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[8:])) + b"\x1f\x8b\x08"
    )
    source_df = read_archives(spark, str(tmp_path / "in"))
    assert [
        row.record for row in source_df.orderBy("archive", "record_no").collect()
    ] == [*records[:3], b"junk\r\n", *records[3:], b""]

    derived_df = derive_records(source_df)
    write_archives(derived_df, str(tmp_path / "out"))
    assert_rows_equal(
        read_archives(spark, str(tmp_path / "out")).select("record"),
        derived_df.select("record").dropna(),
    )


@pytest.mark.parametrize(
    "opening", ["<a ", '<a b="', "<!--", "<script>", "<title", "<a b=c ", "<", "&#1"]
)
def test_repeated_unclosed_markup_avoids_quadratic_parse_time(opening):
    assert parse_html("<p>tea<p>" + opening * 100_000).text.startswith("tea")
