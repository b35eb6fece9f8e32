"""Tests for ingesting records, loose files and container files. The corrupt containers are synthetic."""

from __future__ import annotations

import gzip
import json
from datetime import datetime
from hashlib import sha256

import pytest

from pagefold.archive import Archive
from pagefold.plans import landing, parsing
from pagefold.sources.records import ENVELOPE_SCHEMA
from tests.support import body, fetch, physical_plan, load_report, rows, write_archive

PAYLOAD = b"<p>x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n"


def warc(
    block: bytes, record_type: str = "response", date: str = "2010-05-01T10:00:00Z"
) -> bytes:
    headers = f"content-LENGTH: {len(block)}\r\nWARC-Type:  {record_type} \r\nwarc-date: {date}\r\n"
    return (
        f"WARC/1.0\r\n{headers}WARC-Target-URI: http://www.a.example/\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


WARC_RECORDS = [
    warc(b"about", "warcinfo"),
    warc(b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + PAYLOAD),
]
EXPECTED_FETCH_ROW = (
    1,
    "http://www.a.example/",
    datetime(2010, 5, 1, 10),
    200,
    len(PAYLOAD),
    sha256(PAYLOAD).hexdigest(),
)


def test_land_captures_is_idempotent_reports_counts_and_supports_partition_pruning(
    spark, odd_archive, output
):
    landing.land_captures(spark, odd_archive, output)
    captures_df = landing.land_captures(spark, odd_archive, output)
    metrics = load_report(f"{output}/captures.parquet")
    assert metrics["captures"] == captures_df.count()
    assert (
        sum(metrics.values())
        == Archive(spark, odd_archive).table("meta_records").count()
    )
    assert "PartitionFilters: [isnotnull(capture_day" in physical_plan(
        captures_df.filter("capture_day >= '2011-01-01'")
    )
    landing.quarantine_captures(spark, odd_archive, output)
    assert (
        sum(load_report(f"{output}/quarantine.parquet").values()) == metrics["invalid"]
    )


def test_delivery_files_are_ingested_in_order(spark, tmp_path, empty_archive, output):
    line = json.dumps({"record_id": "r", "kind": "metadata", "metadata": fetch()})
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.jsonl").write_text(f"{line}\n")
    (tmp_path / "in" / "b.jsonl").write_text(f"{{broken\n\n{line}\n")
    status_df = landing.ingest_delivery_lines(
        spark, empty_archive, output, files=str(tmp_path / "in")
    )
    assert [status for _, status in rows(status_df, "line_id", "status")] == [
        "accepted",
        "malformed",
        "blank",
        "repeat",
    ]
    assert rows(
        spark.read.parquet(f"{output}/delivered_captures.parquet"), "record_id"
    ) == [("r",)]
    assert rows(spark.read.parquet(f"{output}/rejected_lines.parquet"), "line") == [
        ("{broken",)
    ]


def test_delivery_ingestion_is_incremental_and_idempotent(
    spark, tmp_path, empty_archive, output
):
    for record_id, delivery_no in (("a", None), ("b", None), ("a", None), ("c", 7)):
        line = json.dumps(
            {"record_id": record_id, "kind": "metadata", "metadata": fetch()}
        )
        (tmp_path / "delivery.jsonl").write_text(f"{line}\nbroken {record_id}\n")
        landing.ingest_delivery_lines(
            spark, empty_archive, output, str(tmp_path / "delivery.jsonl"), delivery_no
        )
    accepted_df = spark.read.parquet(f"{output}/delivered_captures.parquet")
    rejected_df = spark.read.parquet(f"{output}/rejected_lines.parquet")
    expected = [(1, "a"), (2, "b"), (7, "c")]
    assert (
        rows(accepted_df, "delivery_no", "record_id")
        == rows(rejected_df, "delivery_no", "right(line, 1)")
        == expected
    )


def test_extract_subarchive_writes_valid_archive_and_refuses_overwrite(
    spark, odd_archive, output
):
    extracted_rows = rows(landing.extract_subarchive(spark, odd_archive, output))
    assert rows(landing.extract_subarchive(spark, output, sites=[])) == extracted_rows
    expected_ids = [(content,) for content, _, n_bytes, _ in extracted_rows if n_bytes]
    assert (
        rows(Archive(spark, output).table("data_records"), "record_id") == expected_ids
    )
    with pytest.raises(FileExistsError):
        landing.extract_subarchive(spark, odd_archive, output)


def test_extract_subarchive_can_be_retried_after_partial_write(spark, tmp_path, output):
    tables = {"meta_records": [fetch("a")], "data_records": [body("a", "text")]}
    archive_dir = write_archive(tmp_path / "archive", **tables)
    (tmp_path / "archive" / "data_records.parquet").write_text("not a table")
    with pytest.raises(Exception, match="data_records"):
        landing.extract_subarchive(spark, archive_dir, output)
    write_archive(tmp_path / "archive", **tables)
    assert rows(
        landing.extract_subarchive(spark, archive_dir, output),
        "content",
        "n_captures",
        "n_bytes",
    ) == [("a", 1, 4)]


def test_loose_files_are_deduplicated_by_content(
    spark, tmp_path, empty_archive, output
):
    page = b"<title>T</title><p>caf\xe9"
    (tmp_path / "in" / "deep").mkdir(parents=True)
    for name, payload in (
        ("a.html", page),
        ("deep/b.htm", page),
        ("empty.html", b""),
        ("notes.txt", b"x"),
    ):
        (tmp_path / "in" / name).write_bytes(payload)
    for _ in range(2):
        pages_df = landing.ingest_loose_pages(
            spark, empty_archive, output, files=str(tmp_path / "in")
        )
    assert rows(pages_df, "n_files", "right(url, 6)", "page_title", "n_fragments") == [
        (2, "a.html", "T", 2)
    ]
    assert rows(Archive(spark, output).table("data_records")) == [
        (sha256(page).hexdigest(), "data", page)
    ]


def test_warc_files_are_read_until_first_corrupt_record(spark, tmp_path, output):
    uncompressed = b"".join(WARC_RECORDS)
    compressed = b"".join(map(gzip.compress, WARC_RECORDS))
    valid = {"a.warc": uncompressed, "b.warc.gz": compressed}
    corrupt = {
        "cut.warc": uncompressed + WARC_RECORDS[1][:-1],
        "cut.warc.gz": compressed + gzip.compress(WARC_RECORDS[1])[:60],
        "huge.warc": uncompressed
        + b"WARC/1.0\r\nContent-Length: 99999999999999\r\n\r\nx",
        "junk.warc": uncompressed + b"junk\r\n" + WARC_RECORDS[1],
        "junk.warc.gz": compressed + b"junk",
    }
    unreadable = {"null.warc": None, "foreign.warc.gz": uncompressed}
    edge_cases = {
        "empty.warc": b"",
        "odd.warc": warc(b"no status line", date="soon")
        + warc(b"HTTP/1.0 302\r\n\r\n"),
    }
    files = [
        {"file_name": name, "body": data}
        for name, data in (valid | corrupt | unreadable | edge_cases).items()
    ]
    fetches_df = landing.read_warc_files(
        spark, write_archive(tmp_path, warc_files=files), output
    )
    assert rows(fetches_df) == [
        *((name, *EXPECTED_FETCH_ROW) for name in valid | corrupt),
        ("odd.warc", 0, EXPECTED_FETCH_ROW[1], None, None, None, None),
        ("odd.warc", *EXPECTED_FETCH_ROW[:3], 302, 0, sha256(b"").hexdigest()),
    ]
    reported = rows(
        spark.read.parquet(f"{output}/damaged_files.parquet"), "file_name", "record_no"
    )
    assert dict(reported) == dict.fromkeys(corrupt, 2) | dict.fromkeys(unreadable, 0)


def test_warc_directory_is_converted_to_archive(spark, tmp_path, empty_archive, output):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "first crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, WARC_RECORDS))
    )
    (tmp_path / "in" / "second.warc").write_bytes(b"".join(WARC_RECORDS))
    fetches_df = landing.read_warc_files(
        spark, empty_archive, output, files=str(tmp_path / "in")
    )
    assert rows(fetches_df.drop("file_name")) == [EXPECTED_FETCH_ROW] * 2
    archive = Archive(spark, output)
    joined_df = archive.captures().join(archive.pages(), "content")
    expected = ("a.example", True, "text/html", 1, PAYLOAD.decode())
    assert (
        rows(joined_df, "site", "active", "mime_type", "n_copies", "html")
        == [expected] * 2
    )


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_envelope_records_are_split_into_metadata_and_data_tables(
    spark, tmp_path, file_format
):
    records = [
        ("m", "metadata", {"url": "u", "other": "x"}, None),
        ("d", "data", None, b"\xff"),
        ("h", "header", None, None),
    ]
    spark.createDataFrame(records, ENVELOPE_SCHEMA).write.save(
        str(tmp_path / "in"), file_format
    )
    archive = landing.unpack_containers(
        spark, str(tmp_path / "in"), file_format=file_format
    )
    assert rows(archive.table("meta_records"), "record_id", "url", "date") == [
        ("h", None, None),
        ("m", "u", None),
    ]
    assert rows(archive.table("data_records")) == [("d", "data", b"\xff")]


def test_parser_failures_are_isolated_per_page(spark, tmp_path, output):
    parser_outputs = {
        "fine": ["a", "b"],
        "nothing": [],
        "number": [1],
        "none": None,
        "text": "ab",
        "surrogate": ["\ud800"],
    }
    archive_dir = write_archive(
        tmp_path,
        data_records=[body(name, name) for name in (*parser_outputs, "raises")],
    )
    parsed_df = parsing.plug_in_parser(
        spark, archive_dir, output, parser=lambda page: parser_outputs[page]
    )
    assert rows(parsed_df.filter("parsed OR texts IS NOT NULL")) == [
        ("fine", True, ["a", "b"]),
        ("nothing", True, []),
    ]
    assert load_report(f"{output}/parsed_pages.parquet") == {"pages": 7, "failed": 5}
