"""Tests for jobs that read landed captures and pages instead of the raw records."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from pagefold.archive import Archive
from pagefold.plans import indexing, landing
from pagefold.plans.run import Fragmenter, Run
from tests.support import (
    body,
    get_data_file_mtimes,
    fetch,
    rows,
    settings,
    shuffled_bytes,
    write_archive,
)


def test_bucketed_pages_are_not_shuffled_for_segmentation_or_join(spark, tmp_path):
    content_ids = [f"c{i}" for i in range(40)]
    page = f"<p>{'word ' * 10_000}</p>"
    records = {
        "meta_records": list(map(fetch, content_ids)),
        "data_records": [body(content_id, page) for content_id in content_ids],
    }
    archive_dir = write_archive(tmp_path, **records)

    def measure_shuffle_bytes() -> int:
        run = replace(
            Run.over(spark, archive_dir, [], fragmenter=Fragmenter.BLOCKS),
            prefilter_from_bytes=0,
        )
        parsed = run.with_fragments(run.versions())
        assert [len(row.fragments) for row in parsed.collect()] == [1] * len(
            content_ids
        )
        return shuffled_bytes(parsed)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert measure_shuffle_bytes() > len(page) * len(content_ids)
        landing.land_pages(spark, archive_dir, archive_dir, buckets=3)
        assert len(get_data_file_mtimes(f"{archive_dir}/decoded_pages.parquet")) == 3
        assert measure_shuffle_bytes() < len(page)


def test_landed_pages_can_be_overwritten_with_different_bucketing(
    spark, empty_archive, tmp_path
):
    archive_dir = write_archive(tmp_path, data_records=[body("a", "1"), body("b", "2")])
    for buckets in (4, None, 2):
        landing.land_pages(spark, archive_dir, archive_dir, buckets)
        assert rows(
            Archive(spark, archive_dir).pages().filter("content = 'b'"), "html"
        ) == [("2",)]
    assert rows(landing.land_pages(spark, empty_archive, archive_dir, buckets=2)) == []


def test_falls_back_to_raw_table_when_landed_table_is_stale(spark, tmp_path, caplog):
    archive_dir = write_archive(
        tmp_path, meta_records=[fetch("a")], data_records=[body("a", "1")]
    )
    landing.land_captures(spark, archive_dir, archive_dir)
    landing.land_pages(spark, archive_dir, archive_dir)
    archive = Archive(spark, f"file://{archive_dir}/")
    assert archive.landed("captures") and archive.landed("decoded_pages")
    write_archive(
        tmp_path,
        meta_records=[fetch("a"), fetch("b")],
        data_records=[body("a", "1"), body("b", "2")],
    )
    assert (
        rows(archive.captures(), "content")
        == rows(archive.pages(), "content")
        == [("a",), ("b",)]
    )
    assert rows(indexing.select_captures(spark, archive_dir, []), "content") == [
        ("a",),
        ("b",),
    ]
    assert "out of date" in caplog.text


def test_interrupted_landing_is_not_treated_as_empty_archive(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path, meta_records=[fetch("a")], data_records=[body("a", "1")]
    )
    for table_name in ("captures", "decoded_pages"):
        Path(archive_dir, f"{table_name}.parquet", "_temporary").mkdir(parents=True)
    archive = Archive(spark, archive_dir)
    assert (
        rows(archive.captures(), "content")
        == rows(archive.pages(), "content")
        == [("a",)]
    )
    assert rows(indexing.select_captures(spark, archive_dir, []), "content") == [("a",)]
