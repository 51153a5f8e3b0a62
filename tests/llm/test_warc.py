"""Tests for WARC archive round trips and capture assembly.

All pages and records, including the corrupt ones, are synthetic test data.
"""

import gzip
import hashlib
import zlib
from datetime import datetime

import pytest

from ladlework.llm.warc import captures
from ladlework.llm.warc.archives import read_archives, write_archives
from ladlework.llm.warc.captures import assemble_captures, field_value, with_originals
from ladlework.sources.scratch import materialize
from tests.llm.samples import LONG_TEXT, table, with_conflicting_columns
from tests.support.compare import assert_same_rows

FETCHES_SCHEMA = (
    "id bigint, url string, fetched_at timestamp_ntz, content_type string, payload binary,"
    " metadata map<string, string>"
)
NOON = datetime(2024, 3, 10, 12)
SHARED, TOO_SMALL = b"s" * 100, b"t" * 99
WARC_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + bytes(range(256))
# Page name -> (ID, URL, payload, name of the original page if this is a revisit).
PAGES = {
    "first": (2, "http://a.example/x y\r\nWARC-Type: z", SHARED, None),
    "later": (10, "http://b.example/é?q#f", SHARED, "first"),
    "no id": (None, "nonsense", SHARED, "first"),
    "small": (3, "", TOO_SMALL, None),
    "small again": (3, None, TOO_SMALL, None),
    "null": (5, None, None, None),
    "tricky": (6, "http://c.example", WARC_LIKE_PAYLOAD, None),
    "long": (7, "http://c.example", LONG_TEXT.encode() * 10, None),
}


def record(record_type, record_id, *links, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        "WARC-Date:\r\n 2024-01-01T00:00:00Z",
    ]
    lines += [f"WARC-Record-ID: <{record_id}>"] * bool(record_id)
    lines += [
        *(f"WARC-Concurrent-To: <{link}>" for link in links),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (
            fetch_id,
            url,
            NOON if url else None,
            url and "text/html",
            payload,
            {"name": name, "x": None},
        )
        for name, (fetch_id, url, payload, _) in PAGES.items()
    ]
    fetches_df = table(spark, [*rows, *rows[:2], [None] * 6], FETCHES_SCHEMA)
    archive_dir = tmp_path_factory.mktemp("crawl") / "archives"
    write_archives(
        with_conflicting_columns(fetches_df), str(archive_dir), fetches_per_file=3
    )
    return archive_dir


def test_writes_each_record_as_separate_gzip_member(folder):
    member_count = 0
    for file in folder.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert decompressor.eof and header.startswith(b"WARC/1.1\r\n")
            assert header.count(b"\nWARC-Type") == 1
            assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
            assert (
                b"Date: 2024-03-10T12:00:00Z" in header
                or b"Date: 1970-01-01T00:00:00Z" in header
            )
            remaining = decompressor.unused_data
            member_count = member_count + 1
    assert member_count == 3 * (len(PAGES) + 3)


def test_each_page_round_trips_as_one_capture(spark, folder):
    captures_df = assemble_captures(
        with_conflicting_columns(read_archives(spark, str(folder)))
    )
    rows = (
        with_originals(materialize(captures_df))
        .select(
            field_value("metadata", "NAME"),
            field_value("original.metadata", "name"),
            "*",
        )
        .collect()
    )
    assert sorted(str(row[0]) for row in rows) == sorted([*PAGES, "None"])
    for row in rows:
        _, _, payload, original_name = PAGES.get(row[0], [None] * 4)
        stored = (row.original or row).response
        assert row[1] == original_name
        assert row.response.record_type == ("revisit" if original_name else "response")
        assert stored.payload == (payload or b"") and stored.payload_bytes == len(
            stored.payload
        )
        assert stored.payload_digest == hashlib.sha256(stored.payload).hexdigest()
        assert [request.first_line[:5] for request in row.requests] == ["GET /"]
        assert len(row.metadata) == 1


@pytest.mark.usefixtures("nothing_is_small")
def test_resolves_links_bidirectionally_and_across_files(spark, tmp_path):
    records_a = [
        record("warcinfo", "info"),
        record("request", "q1"),
        record("response", "r1", "q1"),
    ]
    records_a += [record("metadata", "m2", "q2"), record("request", "lost", "gone")]
    records_a += [record("request", ""), record("revisit", "r2")]
    records_b = [record("metadata", "m1", "r1"), record("request", "q2", "r2")]
    records_b += [
        record("metadata", "both", "r2", "r1"),
        record("resource", "r3", "r1"),
    ]
    records_b += [record("metadata", "m1", "r1"), record("response", "r1", "q1")]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    captures_df = assemble_captures(read_archives(spark, str(tmp_path))).select(
        "capture_id", "response.record_id", "requests.record_id", "metadata.record_id"
    )
    *explicit_id_rows, (generated_id, *generated_id_fields) = sorted(
        map(tuple, captures_df.collect())
    )
    assert generated_id_fields == [None, [generated_id], []]
    assert explicit_id_rows == [
        ("lost", None, ["lost"], []),
        ("r1", "r1", ["q1"], ["both", "m1"]),
        ("r2", "r2", ["q2"], ["m2"]),
        ("r3", "r3", [], []),
    ]


def test_splits_oversized_capture_across_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(captures, "RECORDS_PER_ROW", 50)
    metadata_records = [record("metadata", f"m{i}", "hot") for i in range(400)]
    (tmp_path / "a.warc").write_bytes(
        b"".join([record("response", "hot"), *metadata_records])
    )
    rows = sorted(assemble_captures(read_archives(spark, str(tmp_path))).collect())
    assert [(row.capture_id, row.part) for row in rows] == [
        ("hot", part) for part in range(8)
    ]
    assert [row.response is not None for row in rows] == [True] + [False] * 7
    sizes = [len(row.metadata) for row in rows]
    assert sum(sizes) == 400 > 5 * max(sizes)


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    first = record("resource", "a", block=b"fine")
    second = record("resource", "b", block=b"x" * 99)
    corrupt_files = {
        "cut.warc": first + second[:-50],
        "cut.warc.gz": gzip.compress(first) + gzip.compress(second)[:30],
        "noise.warc": first + b"noise\r\n" + second,
        "unsized.warc": first + second.replace(b"Length: 99", b"Length: -1"),
    }
    for name, content in corrupt_files.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_archives(spark, str(tmp_path), payloads=False)
    expected = [
        ("resource", "2024-01-01T00:00:00Z", 4, None),
        ("unreadable", None, None, None),
    ]
    assert_same_rows(
        records_df.select("record_type", "date", "payload_bytes", "payload"),
        expected * 4,
    )


def test_empty_table(spark, tmp_path):
    write_archives(table(spark, [], FETCHES_SCHEMA), f"{tmp_path}/none")
    records_df = read_archives(spark, f"{tmp_path}/none")
    assert with_originals(assemble_captures(records_df)).collect() == []
