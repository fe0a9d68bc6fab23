"""Tests for WARC reading and writing. All pages, URLs and archives, valid or corrupt, are synthetic."""

import gzip
import zlib
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns
from tillstar.llm.queries import warc_captures
from tillstar.llm.warc import assemble_captures, resolve_revisits, write_pages
from tillstar.llm.warc_files import read_records

SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)


def pages(rows) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_raw_record(
    record_id: str | None, record_type: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *([f"WARC-Record-ID:\r\n <urn:{record_id}>"] if record_id else []),
    ]
    lines += [
        f"WARC-Concurrent-To: <urn:{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_payloads_of_at_least_100_bytes_to_lowest_page_id(spark, tmp_path):
    warc_like_html = "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    htmls = [
        None,
        "",
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        warc_like_html,
        "\r\n\r\nlong " * 900_000,
    ] + [warc_like_html] * 40
    urls = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: request",
        "https://example.org/é?q=1#top",
    ]
    rows = [(20 - index, urls[index % 4], html) for index, html in enumerate(htmls)]
    pq.write_table(pages(rows + rows[3:6]), tmp_path / "pages.parquet")

    expected = set()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = (
            min(other_id for other_id, _, text in rows if text == html)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.add(
            (
                page_id,
                len(payload),
                sha256(payload).hexdigest(),
                *type_and_reference,
                1,
                1,
            )
        )
    assert sorted(map(tuple, warc_captures(spark, str(tmp_path)).collect())) == sorted(
        expected
    )


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    html = "<p>héllo</p>" * 20
    rows = [
        (1, "http://example.com/a?b=1", html),
        (2, "http://example.com/copy", html),
        (None, None, html),
    ]
    write_pages(
        with_conflicting_columns(spark.createDataFrame(pages(rows))),
        str(tmp_path / "with space"),
    )

    members = []
    for content in map(Path.read_bytes, (tmp_path / "with space").glob("*.warc.gz")):
        while content:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(content))
            content = decompressor.unused_data
    assert len(members) == 9 and all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )
    assert sum(html.encode() in member for member in members) == 2

    captures = resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path / "with space")))
    ).collect()
    assert [bytes(capture.response.payload) for capture in captures] == [
        html.encode()
    ] * 3
    [first_capture] = [
        capture for capture in captures if capture.response.target_uri == rows[0][1]
    ]
    assert (first_capture.response.http_status, first_capture.response.media_type) == (
        200,
        "text/html; charset=utf-8",
    )
    assert (
        first_capture.requests[0].http_header
        == "GET /a?b=1 HTTP/1.1\r\nHost: example.com"
    )
    assert first_capture.metadata[0].fields == [("page-id", "1")]


def test_assembles_captures_across_archives_regardless_of_link_direction(
    spark, tmp_path
):
    (tmp_path / "one.warc").write_bytes(
        make_raw_record("r1", "response")
        + make_raw_record("q2", "request")
        + make_raw_record("m1", "metadata", "q1")
        + make_raw_record(None, "request")
    )
    second_archive = [
        make_raw_record("q1", "request", "r1"),
        make_raw_record("r2", "response", "q2", "r1"),
        make_raw_record("m2", "metadata", "r2", "r1"),
    ]
    second_archive += [
        make_raw_record("lost", "metadata", "absent"),
        make_raw_record("v", "revisit"),
        make_raw_record("q1", "request", "r1"),
    ]
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, second_archive)))

    def get_ids(records) -> list:
        return [
            record.record_id and record.record_id.removeprefix("urn:")
            for record in records
            if record
        ]

    captures = resolve_revisits(
        assemble_captures(with_conflicting_columns(read_records(spark, str(tmp_path))))
    ).collect()
    assert sorted(
        (get_ids([row.response]), get_ids(row.requests), get_ids(row.metadata))
        for row in captures
    ) == [
        ([], [], ["lost"]),
        ([], [None], []),
        (["r1"], ["q1"], ["m1", "m2"]),
        (["r2"], ["q2"], []),
        (["v"], [], []),
    ]
    assert [
        row.response.payload_bytes for row in captures if row.capture_id == "urn:v"
    ] == [None]


def test_splits_capture_exceeding_max_members_into_multiple_rows(spark, tmp_path):
    metadata_records = [
        make_raw_record(f"m{index}", "metadata", "r") for index in range(200)
    ]
    (tmp_path / "hot.warc").write_bytes(
        make_raw_record("r", "response") + b"".join(metadata_records)
    )
    parts = (
        assemble_captures(read_records(spark, str(tmp_path)), max_members=50)
        .orderBy("part")
        .collect()
    )
    assert [(row.part, row.response is not None) for row in parts] == [
        (0, True),
        (1, False),
        (2, False),
        (3, False),
    ]
    assert sum(len(row.metadata) for row in parts) == 200


def test_reports_corruption_after_readable_records(spark, tmp_path):
    valid_record = make_raw_record("r", "response", block=b"x" * 50)
    corrupt_archives = {
        "cut.warc": valid_record + valid_record[:-20],
        "junk.warc": valid_record + b"junk",
        "cut.warc.gz": gzip.compress(valid_record) + gzip.compress(valid_record)[:30],
    }
    for name, content in corrupt_archives.items():
        (tmp_path / name).write_bytes(content)
    actual = [
        (Path(row.archive).name, row.record_type, row.record_offset)
        for row in read_records(spark, str(tmp_path)).collect()
    ]
    assert sorted(actual) == sorted(
        (name, *entry)
        for name in corrupt_archives
        for entry in [("response", 0), ("damaged", len(valid_record))]
    )


def test_empty_input_returns_no_captures(spark, tmp_path):
    pq.write_table(pages([]), tmp_path / "pages.parquet")
    assert warc_captures(spark, str(tmp_path)).count() == 0
