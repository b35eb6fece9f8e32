"""Tests that streaming results match batch results despite late data, a restart and a replayed micro-batch."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from pagefold import cli
from pagefold.archive import Archive
from pagefold.plans.run import Run
from pagefold.plans.sql import compose_query, build_statement
from pagefold.streaming import monitoring
from pagefold.streaming.captures import (
    AvailabilityTrackingJob,
    CaptureIngestionJob,
    PagePairingJob,
    VersionTrackingJob,
)
from pagefold.streaming.indexing import EventTracking, SearchIndexing
from pagefold.streaming.job import read_inbox
from pagefold.streaming.monitoring import (
    CrawlActivityJob,
    OutageAlertJob,
    UrlTrackingJob,
)
from tests.odd_archive import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    body,
    fetch,
    query,
    rows,
    settings,
    write_archive,
    write_rows,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Feed tables to a job in three micro-batches, simulating a crash just before the second is committed."""

    def feed_batches(job_factory, **tables):
        for batch_id in range(3):
            for name, batches in tables.items():
                write_rows(
                    tmp_path / name / f"{batch_id}.parquet", name, batches[batch_id]
                )
            if batch_id:
                job = job_factory()
                with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
                    job.catch_up(
                        *(
                            read_inbox(spark, str(tmp_path / name), name, 1)
                            for name in tables
                        )
                    )
            if batch_id == 1:
                for commit_file in ("1", ".1.crc"):
                    Path(job.folder, "_progress", "commits", commit_file).unlink()
        return job

    return feed_batches


def split_into_batches(table_name):
    return [
        generate_edge_case_tables()[table_name][batch_id::3] for batch_id in range(3)
    ]


def test_captures_are_ingested_exactly_once(spark, feed, odd_archive, output):
    job = feed(
        lambda: CaptureIngestionJob(spark, output),
        meta_records=split_into_batches("meta_records"),
    )
    assert_matches_sql(
        job.read(), odd_archive, compose_query("SELECT DISTINCT * FROM captures")
    )
    rejected_df = job.quarantine.read().select("record_id", "reason", "bad_value")
    assert_matches_sql(rejected_df, odd_archive, build_statement("quarantined_records"))


def test_version_tracking_matches_batch_result(spark, feed, odd_archive, output):
    selection = Run.over(spark, odd_archive).selection
    job = feed(
        lambda: VersionTrackingJob(spark, output, selection),
        meta_records=split_into_batches("meta_records"),
    )
    assert_matches_sql(job.read(), odd_archive, build_statement("versions"))
    assert list(
        Path(output, "_progress", "state").rglob("*.changelog")
    ), "the state should be kept in RocksDB"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_availability_tracking_matches_batch_result(spark, feed, odd_archive, output):
    sites = Archive(spark, odd_archive).sites()
    job = feed(
        lambda: AvailabilityTrackingJob(spark, output, sites),
        meta_records=split_into_batches("meta_records"),
    )
    assert_matches_sql(job.read(), odd_archive, build_statement("availability_lines"))


def test_captures_join_bodies_regardless_of_arrival_order(
    spark, feed, odd_archive, output
):
    body_batches = split_into_batches("data_records")
    job = feed(
        lambda: PagePairingJob(spark, output),
        meta_records=split_into_batches("meta_records"),
        data_records=body_batches,
    )
    expected_sql = """SELECT DISTINCT record_id, content, url, captured_at, payload IS NOT NULL AS has_page,
                      octet_length(payload) AS n_bytes FROM captures LEFT JOIN page_bodies USING (content)"""
    assert_matches_sql(job.read(), odd_archive, compose_query(expected_sql))


def test_pairing_writes_one_file_per_directory_for_small_batch(spark, tmp_path, output):
    write_rows(
        tmp_path / "meta_records" / "0.parquet",
        "meta_records",
        [fetch(f"c{n}") for n in range(200)],
    )
    write_rows(
        tmp_path / "data_records" / "0.parquet",
        "data_records",
        [body(f"c{n}", "text") for n in range(200)],
    )
    job = PagePairingJob(spark, output)
    paired_df = job.catch_up(
        *(read_inbox(spark, str(tmp_path / name), name) for name in job.inputs)
    )
    assert rows(paired_df, "n_bytes") == [(4,)] * 200
    assert set(
        Counter(path.parent for path in Path(output).rglob("part-*")).values()
    ) == {1}


def test_url_tracking_matches_batch_result(spark, feed, odd_archive, output):
    job = feed(
        lambda: UrlTrackingJob(spark, output),
        meta_records=split_into_batches("meta_records"),
    )
    expected_sql = """SELECT url, content, last_seen, valid_from AS current_since, version_no - 1 AS n_changes
                  FROM url_runs WHERE valid_to IS NULL"""
    assert_matches_sql(job.read(), odd_archive, compose_query(expected_sql))


def test_url_tracking_sorts_only_hours_with_content_changes(
    spark, tmp_path, output, monkeypatch
):
    visits = (
        ("steady", "a", 1),
        ("steady", "a", 2),
        ("moving", "a", 1),
        ("moving", "b", 2),
        ("moving", "a", 3),
    )
    records = [
        fetch(content, url, f"2010-05-01T10:0{minute}:00Z")
        for url, content, minute in visits
    ]
    recorded_urls = []
    original_hour_summaries = monitoring._hour_summaries

    def spy_hour_summaries(visits_df):
        recorded_urls.extend(rows(visits_df, "url"))
        return original_hour_summaries(visits_df)

    monkeypatch.setattr(monitoring, "_hour_summaries", spy_hour_summaries)
    job = UrlTrackingJob(spark, output)
    job.apply(
        job.changes(
            Archive(spark, write_archive(tmp_path, meta_records=records)).table(
                "meta_records"
            )
        ),
        "first",
    )
    assert recorded_urls == [("moving",)] * 3
    states = rows(
        job.read(),
        "url",
        "content",
        "minute(current_since)",
        "minute(last_seen)",
        "n_changes",
    )
    assert states == [("moving", "a", 3, 3, 2), ("steady", "a", 1, 2, 0)]


def test_crawl_activity_is_sessionized_by_site(spark, feed, odd_archive, output):
    periods = []
    for site, captured_at, active in query(
        odd_archive, compose_query("SELECT site, captured_at, active FROM captures")
    )[1]:
        if (
            not periods
            or periods[-1][0] != site
            or captured_at - periods[-1][2] > timedelta(hours=1)
        ):
            periods.append((site, captured_at, captured_at, 0, 0))
        _, started_at, _, n_captures, n_inactive = periods[-1]
        periods[-1] = (
            site,
            started_at,
            captured_at,
            n_captures + 1,
            n_inactive + (not active),
        )
    assert (
        rows(
            feed(
                lambda: CrawlActivityJob(spark, output),
                meta_records=split_into_batches("meta_records"),
            ).read()
        )
        == periods
    )


def test_outage_alerts_are_raised_and_retracted(spark, feed, odd_archive, output):
    _, captures = query(
        odd_archive, compose_query("SELECT site, capture_day, active FROM captures")
    )
    windows = [
        ((site, day - timedelta(days=offset)), active)
        for site, day, active in captures
        for offset in range(7)
    ]
    totals = Counter(key for key, _ in windows)
    failures = Counter(key for key, active in windows if not active)
    alerts = sorted(
        (*key, n, failures[key])
        for key, n in totals.items()
        if n >= 5 and 2 * failures[key] >= n
    )
    assert 0 < len(alerts) < len(totals)
    assert (
        rows(
            feed(
                lambda: OutageAlertJob(spark, output),
                meta_records=split_into_batches("meta_records"),
            ).read()
        )
        == alerts
    )


def test_longer_payload_deletes_stale_documents(spark, feed, tmp_path, output):
    run = Run.over(
        spark,
        write_archive(tmp_path / "archive", meta_records=[fetch("a"), fetch("b")]),
    )
    batches = [
        [body("a", "<script>x<p>y"), body("b", "kept<p><style>x")],
        [body("a", "<script>x<p>y</script>"), body("b", "kept<p><style>x</style>")],
        [body("a", "short"), body("unselected", "text")],
    ]
    job = feed(lambda: SearchIndexing(run, output), data_records=batches)
    assert rows(job.read(), "id", "frag_text") == [("b0", "kept")]


def test_payload_length_ties_are_broken_lexicographically_regardless_of_arrival_order(
    spark, feed, tmp_path
):
    run = Run.over(
        spark,
        write_archive(tmp_path / "archive", meta_records=[fetch("a"), fetch("b")]),
    )
    batches = [
        [body("a", text_a), body("b", text_b)]
        for text_a, text_b in (("x", "z"), ("z", "y"), ("y", "x"))
    ]
    job = feed(
        lambda: SearchIndexing(run, str(tmp_path / "the index")), data_records=batches
    )
    assert rows(job.read(), "id", "frag_text") == [("a0", "x"), ("b0", "x")]


def test_cli_resumes_stream_from_checkpoint(spark, tmp_path, odd_archive, output):
    for batch_id, records in enumerate(split_into_batches("meta_records")):
        write_rows(
            tmp_path / "meta_records" / f"{batch_id}.parquet", "meta_records", records
        )
        assert (
            cli.main(
                [
                    "stream",
                    "availability",
                    str(tmp_path),
                    output,
                    "--archive",
                    odd_archive,
                ]
            )
            == 0
        )
    assert_matches_sql(
        AvailabilityTrackingJob(spark, output).read(),
        odd_archive,
        build_statement("availability_lines"),
    )


def test_event_tracking_ignores_replies_for_unselected_pages(
    spark, feed, empty_archive, output
):
    run = Run.over(spark, empty_archive)
    assert (
        rows(
            feed(
                lambda: EventTracking(run, output),
                fragment_replies=split_into_batches("fragment_replies"),
            ).read()
        )
        == []
    )


def test_running_stream_merges_activity_periods_on_late_capture(
    spark, tmp_path, output
):
    inbox = tmp_path / "inbox"
    job = CrawlActivityJob(spark, output)
    inbox.mkdir()
    streaming_query = job.start(
        read_inbox(spark, str(inbox), "meta_records"), every="1 second"
    )
    try:
        for hours, expected in (((10, 12), [(10, 10), (12, 12)]), ((11,), [(10, 12)])):
            # Files must appear in the inbox atomically, so write to a staging path and then rename.
            write_rows(
                tmp_path / "next",
                "meta_records",
                [fetch(date=f"2010-05-01T{hour}:00:00Z") for hour in hours],
            )
            (tmp_path / "next").rename(inbox / f"{hours[0]}.parquet")
            # The first call may return based on a directory listing that started before the file arrived.
            streaming_query.processAllAvailable()
            streaming_query.processAllAvailable()
            assert rows(job.read(), "hour(started_at)", "hour(ended_at)") == expected
    finally:
        streaming_query.stop()


@pytest.mark.parametrize("name", cli.STREAMS)
def test_cli_streams_accept_their_declared_inputs(
    spark, tmp_path, odd_archive, output, name
):
    job = cli.STREAMS[name](Run.over(spark, odd_archive), output)
    assert job.changes(
        *(read_inbox(spark, str(tmp_path), table_name) for table_name in job.inputs)
    ).isStreaming
    assert job.read().isEmpty()
