"""Scalability tests that check task memory and shuffle size stay bounded as an archive grows."""

from __future__ import annotations

import gzip
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from pagefold.archive import Archive
from pagefold.operators.search import with_document_frequency
from pagefold.plans import indexing, inventory, parsing
from pagefold.plans.reindexing import DeliveryIndex
from pagefold.plans.run import Run
from pagefold.plans.sql import build_statement
from pagefold.plans.takedowns import ShardedArchive
from pagefold.sinks import warc
from pagefold.sinks.tables import WindowedOutput
from tests.support import (
    assert_matches_sql,
    body,
    fetch,
    physical_plan,
    reply,
    rows,
    settings,
    shuffled_bytes,
    write_archive,
)


@pytest.fixture
def written_plans(monkeypatch):
    """Record the physical plan of every Parquet write, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(self, path, *args, **kwargs):
        plans[path] = physical_plan(self._df)
        original_parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def test_segmentation_partitions_scale_with_page_data_size(
    spark, odd_archive, monkeypatch
):
    spark = spark.newSession()
    n_bytes = Archive(spark, odd_archive).size("data_records")
    monkeypatch.setattr("pagefold.archive.STORED_BYTES_PER_TASK", n_bytes // 20)
    assert ", 21), REPARTITION_BY_NUM" in physical_plan(
        parsing.segment_pages_by_structure(spark, odd_archive)
    )


def test_facet_partitions_scale_with_metadata_size(spark, odd_archive, monkeypatch):
    spark = spark.newSession()
    n_bytes = Archive(spark, odd_archive).size("meta_records")
    monkeypatch.setattr("pagefold.archive.STORED_BYTES_PER_TASK", n_bytes // 20)
    assert ", 21), REPARTITION_BY_NUM" in physical_plan(
        inventory.archive_facets(spark, odd_archive)
    )


def test_upsert_avoids_join_with_existing_documents(
    spark, odd_archive, output, written_plans
):
    indexing.upsert_search_index(spark, odd_archive, output)
    upsert_plans = [
        plan for path, plan in written_plans.items() if path.startswith(output)
    ]
    assert len(upsert_plans) == 3 and not any(
        "_deleted:boolean" in plan or "LeftAnti" in plan for plan in upsert_plans
    )


def test_window_partitioned_write_avoids_sort(spark, output):
    df = spark.range(30).selectExpr(
        "id", "date_add(DATE '2010-01-01', int(id % 3)) AS window_from"
    )
    target = WindowedOutput(spark, output)
    target.replace(df, [])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert rows(target.read("id bigint, window_from date")) == rows(df)


def test_delivery_prefilters_unrelated_content_at_scan(
    spark, tmp_path, output, written_plans, monkeypatch
):
    monkeypatch.setattr("pagefold.plans.run.REBUILD_PREFILTER_FROM_BYTES", 0)
    archive_dir = write_archive(
        tmp_path / "archive",
        meta_records=[fetch("a"), fetch("b")],
        data_records=[body("a", "text"), body("b", "text")],
        fragment_replies=[reply(1, "a", {}), reply(2, "b", {})],
    )
    late_archive_dir = write_archive(
        tmp_path / "late", meta_records=[fetch("a", date="2010-05-02T10:00:00Z")]
    )
    index = DeliveryIndex(Run.over(spark, archive_dir), output)
    index.load()
    written_plans.clear()
    index.deliver(Archive(spark, late_archive_dir).captures(), 1)
    (parse_plan,) = (plan for plan in written_plans.values() if "reply_id" in plan)
    assert "bitmap_construct_agg" in parse_plan
    assert rows(index.read(), "id", "outcome", "n_captures") == [
        ("a0", "updated", 2),
        ("b0", "unchanged", 1),
    ]


def test_sharding_shuffles_before_exploding_documents(
    spark, odd_archive, output, written_plans
):
    ShardedArchive(Run.over(spark, odd_archive), output).load()
    (plan,) = (
        plan for path, plan in written_plans.items() if path.endswith("/documents")
    )
    assert plan.index("Generate inline") < plan.index("Exchange")


def test_document_frequency_shuffles_only_rare_term_postings(spark):
    postings = spark.range(10_000).selectExpr(
        "IF(id < 10, string(id % 5), 'the') AS term", "id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = with_document_frequency(postings, n_common=2)
        assert sorted((row.id, row.df) for row in result.collect()) == list(
            enumerate([2] * 10 + [9990] * 9990)
        )
    assert shuffled_bytes(result) < 2000


def test_shuffle_partitions_scale_with_input_table_size(
    spark, odd_archive, monkeypatch
):
    archive = Archive(spark.newSession(), odd_archive)
    monkeypatch.setattr(
        "pagefold.archive.STORED_BYTES_PER_TASK", archive.size("data_records") // 20
    )
    assert ", 20), ENSURE_REQUIREMENTS" in physical_plan(archive.pages())


def test_only_warc_headers_with_unsafe_bytes_are_escaped_individually(monkeypatch):
    monkeypatch.setattr(warc, "quote", Mock(wraps=warc.quote))
    headers = [
        [("A", "skipped")],
        [("A", "plain"), ("B", None)],
        [("A-URI", "a é"), ("B", "a b\n")],
    ]
    batch = pa.record_batch(
        {
            "headers": pa.array(headers, pa.map_(pa.string(), pa.string())),
            "block": [b"%x"] * 3,
        }
    )
    (compressed,) = warc._compress_batches(1000, [batch[1:]])
    assert [
        gzip.decompress(member + b"\0") for member in compressed["member"].to_pylist()
    ] == [
        b"WARC/1.0\r\nA: plain\r\nContent-Length: 2\r\n\r\n%x\r\n\r\n",
        b"WARC/1.0\r\nA-URI: a%20%C3%A9\r\nB: a b%0A\r\nContent-Length: 2\r\n\r\n%x\r\n\r\n",
    ]
    assert warc.quote.call_count == 2


def test_only_hot_versions_are_shuffled_with_fragments(spark, tmp_path):
    content_ids = [f"c{i}-" for i in range(20)]
    archive_dir = write_archive(
        tmp_path,
        meta_records=[*map(fetch, content_ids), *[fetch(content_ids[0])] * 999],
        data_records=[body(content_id, "text") for content_id in content_ids],
        fragment_replies=[
            reply(i, content_id, {"text": "x" * 20_000})
            for i, content_id in enumerate(content_ids)
        ],
    )
    documents = Run.over(spark, archive_dir).documents()
    assert sorted(len(row.crawl_id) for row in documents.collect()) == [1] * 19 + [1000]
    assert shuffled_bytes(documents) < 30_000


def test_hash_collision_with_hot_version_preserves_history(
    spark, odd_archive, monkeypatch
):
    monkeypatch.setattr("pagefold.operators.versions.SHORT_HISTORY", 3)
    monkeypatch.setattr("pagefold.operators.versions.VERSION_SLOTS", 128)
    run = Run.over(spark, odd_archive)
    assert set(rows(run.listed, "n_captures > 3", "has_history")) == {
        (False, False),
        (False, True),
        (True, False),
    }
    assert_matches_sql(
        run.documents(), odd_archive, build_statement("fragment_documents")
    )
