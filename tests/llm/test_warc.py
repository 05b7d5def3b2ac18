"""Tests for WARC I/O. All pages and archives, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import zlib
from hashlib import sha256

import pytest

from ordermill.llm import jobs
from ordermill.llm.warc import index_pages, read_archives, write_archives
from ordermill.llm.warc_framing import compress, http_payload, split_records
from ordermill.sql_definitions import definition
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, table

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
MESSAGE = (
    CHUNKED_HEADERS
    + b"3;note=x\r\nabc\r\nA\r\n0\r\n\r\n\xff\xfe\x00\r\n\r\n0\r\nTrailer: y\r\n\r\n"
)
PAYLOAD = b"abc0\r\n\r\n\xff\xfe\x00\r\n"


def record(block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *fields, f"content-length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def in_three_segments(name: str, total: int = len(MESSAGE)) -> list[bytes]:
    response_fields = (
        "WARC-Type: response",
        f"WARC-Record-ID: {name}",
        "Content-Type: application/http",
    )
    continuation_fields = "WARC-Type: continuation", f"warc-segment-origin-id:  {name} "
    return [
        record(MESSAGE[:20], *response_fields, "WARC-Segment-Number: 1"),
        record(MESSAGE[20:64], *continuation_fields, "WARC-Segment-Number: 2"),
        record(
            MESSAGE[64:],
            *continuation_fields,
            "WARC-Segment-Number: 3",
            f"WARC-Segment-Total-Length: {total}",
        ),
    ]


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (MESSAGE, PAYLOAD),
        (b"HTTP/1.1 200 OK\r\n\r\n1\r\n", b"1\r\n"),
        (CHUNKED_HEADERS + b"3\r\nabc\r\n", None),
        (CHUNKED_HEADERS + b"2\r\nabc\r\n0\r\n\r\n", None),
        (b"no header", None),
    ],
)
def test_decodes_chunked_transfer_encoding(message, payload):
    assert http_payload(message) == payload


def test_truncated_file_yields_final_entry_with_null_block():
    archive = record(b"one") + record(b"two")
    for content in (
        archive[:-6],
        compress(record(b"one")) + compress(record(b"two"))[:-12],
    ):
        assert [block for _, block in split_records(content)] == [b"one", None]


def test_reassembles_and_validates_segments_across_files(spark, tmp_path):
    valid, missing_middle, missing_last, missing_first = map(
        in_three_segments, ["good", "gap", "cut", "headless"]
    )
    wrong_length = in_three_segments("short", len(MESSAGE) + 1)
    warcinfo = record(b"notes", "WARC-Type: warcinfo", "WARC-Record-ID: info")
    uncompressed = [
        valid[2],
        warcinfo,
        valid[1],
        *missing_middle[::2],
        *wrong_length,
        b"junk",
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(uncompressed))
    gzip_members = map(
        gzip.compress, [valid[1], *missing_last[:2], valid[0], *missing_first[1:]]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(gzip_members))
    assert_same_rows(
        read_archives(spark, str(tmp_path))
        .select("record_id", "payload", "problem")
        .collect(),
        [
            ("good", PAYLOAD, None),
            ("info", b"notes", None),
            ("gap", None, "missing segment"),
            ("cut", None, "missing segment"),
            (None, None, "missing segment"),
            ("short", None, "wrong total length"),
            (None, None, "damaged file"),
        ],
    )


def test_edge_case_long_and_duplicate_pages_round_trip(spark, tmp_path):
    nested_warc = "é" * 90 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n"
    htmls = [*EDGE_CASE_TEXTS * 2, "x" * 99, "x" * 99, "漢" * 300_000]
    responses = [
        *enumerate(htmls),
        (50, nested_warc),
        (50, nested_warc),
        (-60, "é" * 50),
        (None, "no id"),
    ]
    revisits = {51: (nested_warc, 50), None: (nested_warc, 50), 61: ("é" * 50, -60)}
    rows = [
        (page_id, "http://a/b c\r\nWARC-Type: x", html) for page_id, html in responses
    ]
    rows += [(page_id, None, html) for page_id, (html, _) in revisits.items()]
    archive_dir = str(tmp_path / "archive")
    write_archives(
        table(spark, rows, PAGES_SCHEMA),
        archive_dir,
        segment_bytes=200,
        file_bytes=100_000,
    )

    def length_and_digest(html):
        payload = (html or "").encode()
        return len(payload), sha256(payload).hexdigest()

    assert_same_rows(
        index_pages(read_archives(spark, archive_dir)).collect(),
        [
            (page_id, *length_and_digest(html), "response", None, None)
            for page_id, html in responses
        ]
        + [
            (page_id, *length_and_digest(html), "revisit", refers_to, None)
            for page_id, (html, refers_to) in revisits.items()
        ],
    )


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    pages_df = table(
        spark, [(1, "http://a/", "one"), (2, "http://b/", "two")], PAGES_SCHEMA
    )
    write_archives(pages_df, str(tmp_path / "archive"))
    content = b"".join(
        file.read_bytes() for file in (tmp_path / "archive").glob("part-*")
    )
    for _ in range(2):
        decompressor = zlib.decompressobj(31)
        assert (
            len(list(split_records(decompressor.decompress(content)))) == 1
            and decompressor.eof
        )
        content = decompressor.unused_data
    assert content == b""


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "archive"))
    assert index_pages(read_archives(spark, str(tmp_path / "archive"))).collect() == []


def test_sample_pages_match_reference_sql(spark, medium):
    assert_matches_sql(
        jobs.archived_pages(spark, medium), medium, definition("archived_pages")
    )
