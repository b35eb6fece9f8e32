"""Test that after a withdrawal, the stored tables match those of an archive built without the sites."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pagefold.operators.documents import DOCUMENT_FIELDS
from pagefold.plans.run import Run
from pagefold.plans.sql import compose_query
from pagefold.plans.takedowns import ShardedArchive, withdraw_sites
from pagefold.sinks.shelves import ShardedTables
from tests.support import (
    body,
    get_data_file_mtimes,
    fetch,
    query,
    reply,
    load_report,
    rows,
    write_archive,
)
from tests.test_reindexing import LATEST_DOCUMENTS_SQL

EARLY = "2010-05-01T10:00:00Z"
LATE = "2011-01-01T10:00:00Z"
EXPECTED_REMAINING_ROWS = [
    ("bodiless", 1, "none", 0, None, None),
    ("other", 1, "kept", 1, date(2010, 4, 1), "http://b.example/other"),
    ("shared", 1, "kept", 1, date(2010, 4, 1), "http://a.example/shared"),
    ("uncaptured", 0, "kept", 0, None, None),
    ("unselected", 1, "kept", 0, None, None),
]


@pytest.fixture
def small_archive(tmp_path) -> str:
    fetches = [
        *[("own", "gone.example", EARLY)] * 2,
        ("own", "GONE.example", "2009-01-01T00:00:00Z"),
        ("shared", "a.example", EARLY),
        ("shared", "gone.example", LATE),
        ("unselected", "a.example", "2009-01-01T00:00:00Z"),
        ("unselected", "gone.example", EARLY),
        ("bodiless", "a.example", EARLY),
        ("bodiless", "gone.example", EARLY),
        ("other", "b.example", EARLY),
    ]
    content_ids = ["own", "shared", "unselected", "other", "uncaptured"]
    return write_archive(
        tmp_path / "archive",
        meta_records=[
            fetch(content, f"http://{site}/{content}", time, site)
            for content, site, time in fetches
        ],
        data_records=[
            body(content, f"<title>{content}</title>") for content in content_ids
        ],
        fragment_replies=[
            reply(i, content, {"text": content})
            for i, content in enumerate(content_ids)
        ],
    )


def find_files_with_withdrawn_rows(folder: str) -> list[Path]:
    text_by_path = {
        path: str(pq.ParquetFile(path).read().to_pylist()).lower()
        for path in get_data_file_mtimes(folder)
    }
    return [
        path
        for path, text in text_by_path.items()
        if "gone.example" in text or "'own'" in text
    ]


def test_index_after_withdrawal_matches_index_built_without_site(
    spark, sample_archive, tmp_path, output
):
    source_archive = Path(sample_archive).with_name("sf0.001")
    table_names = ("meta_records", "data_records", "fragment_replies", "site_list")
    tables = {
        name: pq.read_table(source_archive / f"{name}.parquet").to_pylist()
        for name in table_names
    }
    sites = [
        (record["crawl_session"] or "").lower().partition("@")[0]
        for record in tables["meta_records"]
    ]
    retained_records = [
        record
        for record, site in zip(tables["meta_records"], sites)
        if site != "zorvanel.example"
    ]
    filtered_archive = write_archive(
        tmp_path / "without", **tables | {"meta_records": retained_records}
    )

    result = rows(withdraw_sites(spark, str(source_archive), output))
    columns, expected_docs = query(filtered_archive, LATEST_DOCUMENTS_SQL)
    assert (
        rows(
            ShardedArchive(Run.over(spark, str(source_archive)), output).index(),
            *DOCUMENT_FIELDS,
        )
        == expected_docs
    )

    def count_by_content(archive, table: str) -> Counter:
        return Counter(
            content
            for (content,) in query(
                archive, compose_query(f"SELECT content FROM {table}")
            )[1]
        )

    captures_before = count_by_content(source_archive, "captures")
    captures_after = count_by_content(filtered_archive, "captures")
    page_counts = count_by_content(source_archive, "page_bodies")
    page_status = {
        content: (
            "deleted"
            if captures_before[content] and not captures_after[content]
            else "kept"
        )
        for content in page_counts
    }
    key_indices = [
        columns.index(name) for name in ("page_downl_id", "window_from", "page_url")
    ]
    index_summary = {
        key[0]: (n, *key[1:])
        for key, n in Counter(
            tuple(row[i] for i in key_indices) for row in expected_docs
        ).items()
    }
    assert result == [
        (
            content,
            captures_before[content] - captures_after[content],
            captures_after[content],
            page_status.get(content, "none"),
            *index_summary.get(content, (0, None, None)),
        )
        for content in sorted(captures_before | page_counts)
    ]
    deleted_counts = {
        "captures": captures_before.total() - captures_after.total(),
        "pages": Counter(page_status.values())["deleted"],
        "documents": len(query(source_archive, LATEST_DOCUMENTS_SQL)[1])
        - len(expected_docs),
    }
    assert load_report(output) == {"deleted": deleted_counts, "to_erase": []}
    assert min(deleted_counts.values()) > 0


def test_interrupted_withdrawal_keeps_index_and_retry_purges_site(
    spark, small_archive, output, monkeypatch
):
    archive = ShardedArchive(Run.over(spark, small_archive), output)
    archive.load()
    input_paths = set(Path(small_archive).iterdir())
    mtimes_before = get_data_file_mtimes(output)
    index_before = rows(archive.index())

    def fail_on_documents_write(
        tables, generation, table, new_rows, original_write=ShardedTables._write
    ):
        if table == "documents":
            raise InterruptedError
        original_write(tables, generation, table, new_rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ShardedTables, "_write", fail_on_documents_write)
        archive.withdraw("Gone.Example")
    assert rows(archive.index()) == index_before

    removed = rows(archive.withdraw("Gone.Example"))
    assert removed == [
        ("bodiless", 1, False),
        ("own", 3, True),
        ("shared", 1, False),
        ("unselected", 1, False),
    ]
    assert find_files_with_withdrawn_rows(output) == []
    assert load_report(output) == {
        "deleted": {"captures": 6, "pages": 1, "documents": 2},
        "to_erase": [],
    }
    unchanged_files = mtimes_before.items() & get_data_file_mtimes(output).items()
    assert {path.parent.parent.name for path, _ in unchanged_files} == {
        "captures",
        "pages",
        "documents",
    }

    mtimes_before = get_data_file_mtimes(output)
    rerun_rows = rows(
        withdraw_sites(
            spark, small_archive, output, ["gone.example", "unknown.example"]
        )
    )
    assert rerun_rows == [
        (content, 0, *rest) for content, *rest in EXPECTED_REMAINING_ROWS
    ]
    assert (set(Path(small_archive).iterdir()), get_data_file_mtimes(output)) == (
        input_paths,
        mtimes_before,
    )


def test_files_from_previous_run_are_reported_but_not_deleted(
    spark, small_archive, output
):
    ShardedArchive(Run.over(spark, small_archive), output).load()
    mtimes_before = get_data_file_mtimes(output)
    result_df = withdraw_sites(spark, small_archive, output, "gone.example")
    assert (
        rows(result_df.drop("n_removed").filter("page_status != 'deleted'"))
        == EXPECTED_REMAINING_ROWS
    )
    assert mtimes_before.items() <= get_data_file_mtimes(output).items()
    assert (
        {str(path.parent) for path in find_files_with_withdrawn_rows(output)}
        == set(load_report(output)["to_erase"])
        != set()
    )


def test_withdrawal_from_empty_archive_returns_no_rows(spark, empty_archive):
    assert rows(withdraw_sites(spark, empty_archive)) == []
