"""Tests for WARC writing, reading and capture assembly. All pages and records are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from flightmart.llm.captures import assemble_captures, resolve_revisits
from flightmart.llm.jobs import warc_round_trip
from flightmart.llm.warc import read_warc, write_warc
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import make_df, sort_rows, collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(record_type, record_id, *concurrent_ids, block=b"", more=""):
    concurrent_headers = "".join(
        f"WARC-Concurrent-To: <{concurrent_id}>\r\n" for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <{record_id}>\r\n{concurrent_headers}{more}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_duplicate_payloads_become_revisits_of_highest_page_id(scattered, tmp_path):
    warc_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    bodies = [None, "", "<p>é😀</p>", warc_like_body, generate_text(1, 100_000)]
    urls = [
        None,
        "",
        "http://example.org/ñ a\r\nWARC-Type: x",
        "https://example.com/?q=1#top",
    ]
    pages = [(n, urls[n % 4], bodies[n % 5] if n < 9 else "hot") for n in range(60)]
    pages += [(None, urls[3], "hot"), (70, urls[3], "alone")]
    pages_df = with_clashing_columns(
        make_df(scattered, PAGES_SCHEMA, pages + pages[-1:]), "payload", "content"
    )
    pages_df.repartition(3).write.parquet(str(tmp_path / "pages.parquet"))

    original_id_by_html = {html or "": page_id for page_id, _, html in sort_rows(pages)}
    expected = [
        (
            page_id,
            len(payload := (html or "").encode()),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *(
                ("response", None)
                if original_id == page_id
                else ("revisit", original_id)
            ),
        )
        for page_id, _, html in pages
        for original_id in [original_id_by_html[html or ""]]
    ]
    results = warc_round_trip(
        scattered, str(tmp_path), str(tmp_path / "web archives")
    ).collect()
    assert sort_rows(row[:5] for row in results) == sort_rows(expected)
    assert {row.request_line for row in results if row.page_id == 70} == {
        "GET /?q=1 HTTP/1.1"
    }


def test_payloads_below_revisit_threshold_round_trip_without_deduplication(
    spark, tmp_path
):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, None, html) for n, html in enumerate(["é", "abc"] * 2)],
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    captures_df = resolve_revisits(assemble_captures(read_warc(spark, str(tmp_path))))
    columns = ("response.record_type", "response.payload", "original.response.payload")
    assert collect_sorted(captures_df, *columns) == [
        ("response", b"abc", None),
        *[("response", "é".encode(), None)] * 2,
        ("revisit", b"", b"abc"),
    ]


def test_joins_concurrent_records_in_either_direction_and_across_files(spark, tmp_path):
    http_response = b"HTTP/1.1 404 Not Found\nVary: a\nvary: b\n\nbody\r\n\r\nmore"
    first_records = [
        record("warcinfo", "info"),
        record(
            "response",
            "a",
            block=http_response,
            more="Content-Type: application/http\r\n",
        ),
        record("request", "ask-b"),
        record("metadata", "about-a-2", "ask-a"),
        record("request", "unanswered", "lost"),
        record("resource", "c"),
    ]
    second_records = [
        record("request", "ask-a", "a"),
        record("response", "b", "ask-b"),
        record("metadata", "about-a-1", "ask-a", "a"),
        *[record("metadata", "about-b", "ask-b")] * 2,
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_records))
    )
    captures = sorted(assemble_captures(read_warc(spark, str(tmp_path))).collect())
    assert [
        (
            row.capture_id,
            bool(row.response),
            [rec.record_id for rec in row.requests + row.metadata],
        )
        for row in captures
    ] == [
        ("<a>", True, ["<ask-a>", "<about-a-1>", "<about-a-2>"]),
        ("<b>", True, ["<ask-b>", "<about-b>"]),
        ("<c>", True, []),
        ("<unanswered>", False, ["<unanswered>"]),
    ]
    response = captures[0].response
    assert (response.start_line, response.fields) == (
        "HTTP/1.1 404 Not Found",
        {"vary": "a, b"},
    )
    assert response.payload == b"body\r\n\r\nmore"


def test_oversized_capture_is_split_across_rows(spark, tmp_path):
    metadata_records = [record("metadata", f"note-{i:03}", "a") for i in range(100)]
    (tmp_path / "crowded.warc").write_bytes(
        b"".join([record("response", "a"), *metadata_records])
    )
    rows = sorted(
        assemble_captures(read_warc(spark, str(tmp_path)), records_per_row=40).collect()
    )
    assert [(row.part, bool(row.response)) for row in rows] == [
        (0, True),
        (1, False),
        (2, False),
    ]
    assert len({rec.record_id for row in rows for rec in row.metadata}) == len(
        metadata_records
    )


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # Deliberately truncate the record.
    (tmp_path / "cut.warc").write_bytes(record("response", "a", block=b"x" * 100)[:-50])
    with pytest.raises(PythonException, match=r"cut\.warc is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_captures(spark, tmp_path):
    make_df(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert warc_round_trip(spark, str(tmp_path)).collect() == []
