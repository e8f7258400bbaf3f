"""Tests for WARC files and their WAT/WET derivatives, using synthetic valid and corrupt archives."""

import base64
import gzip
import hashlib
import json
import random
import uuid
import zlib
from html.parser import HTMLParser
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from pagetally.llm.derivatives import build_derivatives, derive_records, flatten_records
from pagetally.llm.responses import parse_html, read_response
from pagetally.llm.warc_files import read_warc, write_warc
from pagetally.llm.warc_records import get_header, format_headers
from tests.llm.corpora import read_stored_rows

RECORDS_SCHEMA = "kind string, headers string, block binary"
HTML_PAGE = (
    b'<title>T &amp; t</title><p>One <b>t</b>wo<br><a href="/x?a&amp;b">three</a>'
)


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_http_response(payload, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def record(block, *headers):
    header_text = "\r\n".join(
        ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
    )
    return header_text.encode() + block + b"\r\n\r\n"


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_arbitrary_blocks_round_trip_with_one_gzip_member_per_record(spark, output):
    nested = record(b"inner", "WARC-Type: resource")
    random_bytes = random.Random(1).randbytes(9000)
    blocks = [b"", b"\0", b"\0", b"\r\n\r\n" + nested * 2, random_bytes, bytes(2**24)]
    rows = [
        ("warc", "Note: WARC/1.0\r\ncontent-length: 1\r\n", block) for block in blocks
    ]
    write_warc(
        spark.createDataFrame([*rows, (None, None, None)], RECORDS_SCHEMA).coalesce(2),
        output,
    )

    files = list(Path(output).glob("kind=warc/part-*.warc.gz"))
    members = [
        member
        for file in files
        for member in iter_gzip_members(file.read_bytes())
        if member
    ]
    assert [member[:10] for member in members] == [b"WARC/1.1\r\n"] * 7
    actual = (
        read_warc(spark, output).select("block", get_header("Content-Length")).collect()
    )
    assert sorted(actual) == sorted(
        (block, str(len(block))) for block in [*blocks, b""]
    )


@pytest.mark.parametrize(
    "name, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_read_warc_reports_corrupt_records_and_continues(spark, tmp_path, name, pack):
    bad_length_record = record(b"abc").replace(b": 3", b": 99999")
    parts = [
        b"junk",
        record(b"one"),
        bad_length_record,
        record(b"two"),
        record(b"cut off")[:-7],
    ]
    (tmp_path / name).write_bytes(pack(b"".join(parts)))
    rows = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert [row.block for row in rows] == [None, b"one", None, b"two", None]
    assert [row.offset for row in rows] == [len(b"".join(parts[:n])) for n in range(5)]
    assert [bool(row.error) for row in rows] == [True, False, True, False, True]


def test_derivatives_reference_source_response_and_preserve_headers(
    spark, tmp_path, output
):
    warc_headers = [
        "WARC-Type: response",
        "warc-record-id: <urn:x:1>",
        "WARC-Date: 2012-01-01T00:00:00Z",
        "WARC-Target-URI: http://example.org/é",
        f"WARC-Payload-Digest: {sha1(HTML_PAGE)}",
        "X-Note: folded\r\n over two lines",
    ]
    block = make_http_response(HTML_PAGE, "Vary: a", "Vary: b")
    image_response = make_http_response(b"\x89PNG", "Content-Type: image/png")
    image = record(image_response, warc_headers[0], "WARC-Record-ID: <urn:x:2>")
    request = record(b"GET / HTTP/1.1\r\n\r\n", "WARC-Type: request")
    archive = tmp_path / "crawl.warc.gz"
    archive.write_bytes(
        b"".join(map(gzip.compress, [request, record(block, *warc_headers), image]))
    )
    build_derivatives(spark, str(archive), output)

    rows = (
        flatten_records(read_warc(spark, output))
        .orderBy("refers_to", "record_type")
        .collect()
    )
    assert [(row.record_type, row.refers_to, row.target_uri) for row in rows] == [
        ("conversion", "<urn:x:1>", "http://example.org/é"),
        ("metadata", "<urn:x:1>", "http://example.org/é"),
        ("metadata", "<urn:x:2>", None),
    ]
    assert all(row.block_digest == sha1(row.content.encode()) for row in rows)
    assert [
        uuid.UUID(record_id[1:-1]).version
        for record_id in {row.record_id for row in rows}
    ] == [5] * 3
    assert (rows[0].content, rows[0].source_digest) == (
        "One two\nthree",
        sha1(HTML_PAGE),
    )
    assert json.loads(rows[1].content) == {
        "warc_headers": [*warc_headers, f"Content-Length: {len(block)}"],
        "http_headers": ["HTTP/1.1 200 OK", "Vary: a", "Vary: b"],
        "payload_digest": sha1(HTML_PAGE),
        "digest_matches": True,
        "title": "T & t",
        "links": ["/x?a&b"],
    }


def test_derivatives_handle_nulls_duplicates_and_empty_input(spark, tmp_path, output):
    minimal_response = ("x", "WARC-Type: response\r\n", None)
    records_df = spark.createDataFrame(
        [minimal_response, minimal_response, (None, None, None)], RECORDS_SCHEMA
    )
    derived = derive_records(records_df.withColumn("response", lit(1))).collect()
    assert sorted(row.kind for row in derived) == ["wat", "wat", "wet", "wet"]
    assert len({row.headers for row in derived}) == 2

    write_warc(records_df.limit(0), str(tmp_path / "empty"))
    build_derivatives(spark, str(tmp_path / "empty"), output)
    assert read_warc(spark, output).isEmpty()


def test_format_headers_prevents_header_injection(spark):
    headers = format_headers({"A": lit("x\r\nB: y"), "C": lit(None)})
    assert spark.range(1).select(headers, get_header("B", headers)).first() == (
        "A: x%0D%0AB: y\r\n",
        None,
    )


@pytest.mark.parametrize(
    "block, text",
    [
        (
            make_http_response(
                b"3\r\n<p>\r\n2;x\r\nhi\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
            ),
            "hi",
        ),
        (make_http_response(gzip.compress(b"<p>hi"), "Content-Encoding: gzip"), "hi"),
        (make_http_response(b"not packed", "Content-Encoding: gzip"), None),
        (make_http_response(b"<meta charset=latin-1>caf\xe9"), "café"),
        (
            make_http_response(b"caf\xe9", "Content-Type: text/html; charset=nonsense"),
            "caf�",
        ),
        (make_http_response(b"a  <b>", "Content-Type: text/plain"), "a  <b>"),
        (
            make_http_response(b'<i title="a>b">1 < 2</i><!-- c --><script>"</p>"'),
            "1 < 2",
        ),
        (b"no head", "no head"),
        (b"HTTP/1.1 204 No Content\r\n", ""),
    ],
)
def test_payloads_are_decoded(block, text):
    response = read_response(block, None)
    assert (response.text, response.error is None) == (text, text is not None)


def test_declared_digests_are_verified():
    declared = [
        sha1(HTML_PAGE),
        f"sha256:{hashlib.sha256(HTML_PAGE).hexdigest()}",
        sha1(b""),
        "crc:1",
        None,
    ]
    matches = [
        read_response(make_http_response(HTML_PAGE), digest).digest_matches
        for digest in declared
    ]
    assert matches == [True, True, False, None, None]


def test_extracted_text_matches_stdlib_html_parser(sample_dir):
    class VisibleTextParser(HTMLParser):
        hidden, text = False, ""

        def handle_starttag(self, tag, attrs):
            self.hidden = tag in ("script", "style", "title")

        def handle_endtag(self, tag):
            self.hidden = False

        def handle_data(self, data):
            self.text += "" if self.hidden else data

    for row in read_stored_rows(sample_dir, "pages"):
        parser = VisibleTextParser()
        parser.feed(row["html"] or "")
        parser.close()
        assert "".join(parse_html(row["html"] or "")[1].split()) == "".join(
            parser.text.split()
        )
