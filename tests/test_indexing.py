"""Tests for the output of the main jobs and their behavior on reruns, partial runs and restarts."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, lit

from pagefold.archive import Archive
from pagefold.operators.documents import CAPTURE_ARRAY_COLUMNS, DOCUMENT_FIELDS
from pagefold.operators.selection import date_windows
from pagefold.plans import history, indexing, landing, parsing
from pagefold.plans.run import Fragmenter, Run
from pagefold.plans.sql import compose_query, build_statement
from pagefold.session import configure
from tests.odd_archive import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    body,
    get_data_file_mtimes,
    fetch,
    lines,
    physical_plan,
    query,
    reply,
    rows,
    settings,
    shuffled_bytes,
    write_archive,
)


@pytest.mark.parametrize(
    "dates",
    [
        "",
        "2010-01-01",
        "2010-01-01 2010-01-01",
        "2010-02-01 2010-01-01",
        "2010-02-30 x",
    ],
)
def test_date_windows_require_strictly_increasing_dates(dates):
    with pytest.raises(ValueError):
        date_windows(dates)


def test_site_filter_accepts_list_or_file_and_selects_all_when_empty(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path, meta_records=[fetch(site=site) for site in ("a", "b", "B")]
    )
    (tmp_path / "sites.txt").write_text("b\n\nb\n a\n")

    def get_selected_sites(sites):
        return [
            site
            for (site,) in rows(
                indexing.select_captures(spark, archive_dir, sites), "site"
            )
        ]

    assert (
        get_selected_sites(tmp_path / "sites.txt")
        == get_selected_sites(["b", None])
        == ["b"]
    )
    assert get_selected_sites(None) == get_selected_sites([""]) == ["B", "a", "b"]


def test_assigns_years_of_daily_windows_in_single_pass(spark, odd_archive):
    days = [date(2009, 6, 1) + timedelta(days=offset) for offset in range(1000)]
    selected = indexing.select_captures(
        spark, odd_archive, sites=[], dates=days, denied=[]
    )
    expected_sql = compose_query(
        "SELECT record_id, capture_day AS window_from, capture_day + 1 AS window_to FROM captures"
    )
    assert_matches_sql(
        selected.select("record_id", "window_from", "window_to"),
        odd_archive,
        expected_sql,
    )


def test_select_captures_pushes_down_filters_and_prunes_columns(spark, odd_archive):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = physical_plan(indexing.select_captures(spark, odd_archive))
    assert (
        "EqualTo(kind,metadata)" in plan
        and "GreaterThanOrEqual(date,2010-04-01)" in plan
    )
    assert "client_country" not in plan


def get_final_plan(df):
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def test_index_fragments_scans_metadata_twice_with_date_pushdown(
    spark, odd_archive, monkeypatch
):
    plans = []
    for cls, action in (
        (DataFrameWriter, "parquet"),
        (DataFrameWriter, "save"),
        (type(spark.range(0)), "collect"),
    ):

        def spy_action(self, *args, original_action=getattr(cls, action), **kwargs):
            plans.append(
                physical_plan(self._df if isinstance(self, DataFrameWriter) else self)
            )
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, spy_action)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        indexing.index_fragments(spark, odd_archive)
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and "meta_records" in line
    ]
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(date,2010-04-01)" in scan for scan in scans
    )
    assert (
        sum("data_records" in plan for plan in plans)
        == sum("fragment_replies" in plan for plan in plans)
        == 1
    )


@pytest.mark.parametrize("job", [parsing.page_headers, history.date_fragments])
@pytest.mark.parametrize("n_tied", [0, 1])
def test_deduplication_shuffles_payloads_only_to_break_ties(
    spark, tmp_path, job, n_tied
):
    def make_page(i, day=1):
        padding = Random(i).randbytes(20_000).hex()
        return body(
            f"c{i}",
            f'<meta property="article:published_time" content="2010-01-0{day}">{padding}',
        )

    archive_dir = write_archive(
        tmp_path,
        meta_records=[fetch(f"c{i}") for i in range(50)],
        data_records=[
            *(make_page(i, day=2) for i in range(n_tied)),
            *map(make_page, [*range(50), *range(50)]),
        ],
        fragment_replies=[reply(i, f"c{i}", {}) for i in range(50)],
    )
    result = job(spark, archive_dir)
    assert (
        get_final_plan(result).count("FileScan parquet [record_id")
        - (job is history.date_fragments)
        == 1 + n_tied
    )
    assert shuffled_bytes(result) < 40_000 + n_tied * 45_000
    assert all(datetime(2010, 1, 1) in row for row in rows(result))


def test_scan_prefilter_does_not_change_documents(spark, odd_archive):
    run = replace(Run.over(spark, odd_archive), prefilter_from_bytes=0)
    plan = get_final_plan(run.with_fragments(run.versions()))
    payload_scans = [
        line for line in plan.splitlines() if "FileScan" in line and "payload#" in line
    ]
    assert "bitmap_construct_agg" in plan and len(payload_scans) <= 2
    assert_matches_sql(
        run.documents(), odd_archive, build_statement("fragment_documents")
    )


def test_million_capture_arrays_are_complete_and_ordered_in_new_session(
    spark, tmp_path, output
):
    n_captures = 1_000_003
    archive_dir = write_archive(
        tmp_path, meta_records=[fetch("hot")], data_records=[body("hot", "a<p>b")]
    )
    time_expr = "date_format(timestamp_seconds(1272672000 + id div 2), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")"
    record = spark.read.parquet(f"{archive_dir}/meta_records.parquet").first().asDict()
    columns = {name: lit(value).cast("string") for name, value in record.items()} | {
        "date": expr(time_expr)
    }
    spark.range(n_captures).withColumns(columns).drop("id").write.parquet(
        f"{archive_dir}/many"
    )
    run = Run.over(spark, archive_dir, fragmenter=Fragmenter.BLOCKS)
    indexing.store_documents(
        replace(
            run, archive=Archive(spark, archive_dir, meta_records=f"{archive_dir}/many")
        ),
        output,
        5000,
    )

    documents = configure(spark.newSession()).read.parquet(output)
    sizes = rows(documents, "id", *(f"size({name})" for name in CAPTURE_ARRAY_COLUMNS))
    assert sizes == [(doc_id, *[n_captures] * 3) for doc_id in ("hot0", "hot1")]
    assert (
        documents.selectExpr("posexplode(page_downl_date) AS (id, listed)")
        .filter(f"NOT listed <=> {time_expr}")
        .isEmpty()
    )
    assert (
        sum(
            pq.read_metadata(path).num_row_groups
            for path in get_data_file_mtimes(output)
        )
        == 2
    )


def test_small_chunk_and_part_sizes_do_not_change_documents(
    spark, odd_archive, monkeypatch
):
    monkeypatch.setattr("pagefold.operators.versions.CAPTURES_PER_CHUNK", 2)
    monkeypatch.setattr("pagefold.operators.documents.LISTED_PER_PART", 7)
    assert_matches_sql(
        Run.over(spark, odd_archive).documents(),
        odd_archive,
        build_statement("fragment_documents"),
    )


def test_jobs_read_landed_captures_when_available(spark, odd_archive, tmp_path):
    archive_dir = write_archive(
        tmp_path, **(generate_edge_case_tables() | {"meta_records": []})
    )
    landing.land_captures(spark, odd_archive, archive_dir)
    assert "PartitionFilters: [isnotnull(capture_day" in physical_plan(
        indexing.select_captures(spark, archive_dir)
    )
    assert_matches_sql(
        indexing.index_fragments(spark, archive_dir),
        odd_archive,
        build_statement("fragment_documents"),
    )
    assert_matches_sql(
        history.url_version_history(spark, archive_dir),
        odd_archive,
        build_statement("url_runs"),
    )


def test_json_batches_round_trip(spark, odd_archive, output):
    batches = indexing.export_index_batches(spark, odd_archive, output, batch_size=40)
    documents = batches.drop("batch_file")
    assert_matches_sql(
        documents,
        odd_archive,
        compose_query(f"SELECT {', '.join(documents.columns)} FROM fragment_documents"),
    )
    batch_sizes = Counter(name for (name,) in rows(batches, "batch_file"))
    assert max(batch_sizes.values()) == 40
    assert {Path(output, name) for name in batch_sizes} == set(
        get_data_file_mtimes(output)
    )
    assert {field for line in lines(output) for field in json.loads(line)} == set(
        DOCUMENT_FIELDS
    )


def test_empty_archive_exports_no_batches(spark, empty_archive):
    assert rows(indexing.export_index_batches(spark, empty_archive)) == []


@pytest.mark.parametrize("window", ["2010-04-01 2010-10-01", "2010-12-01 2011-03-01"])
def test_upsert_is_idempotent_for_any_window(spark, odd_archive, output, window):
    indexing.upsert_search_index(spark, odd_archive, output)
    rerun_result = indexing.upsert_search_index(
        spark, odd_archive, output, dates=window
    )
    assert_matches_sql(rerun_result, odd_archive, build_statement("current_documents"))
