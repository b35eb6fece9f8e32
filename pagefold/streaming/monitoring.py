"""Streaming jobs that monitor the crawl: current content per URL, crawler activity and site outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from pagefold.functions.dates import hours_since_epoch
from pagefold.operators.captures import CAPTURE_ORDER, captures
from pagefold.operators.history import deduplicate_with_counts
from pagefold.operators.skew import SlicedWindow, skew_join
from pagefold.sinks.incremental import by_day, by_hash
from pagefold.sinks.scratch import cached
from pagefold.streaming.job import StreamJob

_COUNTS_SCHEMA = "n_captures bigint, n_inactive bigint"


class UrlTrackingJob(StreamJob):
    """Tracks each URL's current content, when that content became current, and the number of changes.

    A late capture can split any earlier run of identical content, so all captures are retained, in a
    table rather than in one state value per URL. Each micro-batch recomputes only the affected hours,
    then rebuilds the affected URLs from their hourly summaries.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key_schema = "url string, slice bigint"
        visit_schema = f"{key_schema}, captured_at timestamp, crawl_session string, record_id string, content string"
        last_run_type = "struct<piece_no: bigint, content: string, valid_from: timestamp, last_seen: timestamp>"
        hour_schema = f"{key_schema}, first_content string, last {last_run_type}"
        state_schema = "url string, content string, last_seen timestamp, current_since timestamp, n_changes bigint"
        self.visits = self._log_table(
            "visits", visit_schema, layout=by_day("captured_at")
        )
        self.hours = self._keyed_table(
            "hours", hour_schema, ["slice", "url"], layout=by_hash("url")
        )
        self.urls = self._keyed_table("urls", state_schema, ["url"])

    def changes(self, meta_records: DataFrame) -> DataFrame:
        return (
            captures(meta_records)
            .filter("active")
            .withColumn("slice", hours_since_epoch("captured_at"))
        )

    def apply(self, changes: DataFrame, batch_label: str) -> None:
        new_visits = self.visits.append(changes, batch_label)
        affected_hours = new_visits.select("url", "slice").distinct()
        visits = self.visits.read(near=new_visits)
        with (
            cached(
                _aggregate_hourly_spans(visits).join(
                    affected_hours, affected_hours.columns, "left_semi"
                )
            ) as spans,
            cached(
                spans.filter("has_change").select(affected_hours.columns)
            ) as hours_with_changes,
        ):
            # Materialize the cache so Spark knows its size and, if small, broadcasts it before shuffling any visits.
            hours_with_changes.count()
            change_summaries = _hour_summaries(
                skew_join(
                    visits, hours_with_changes, affected_hours.columns, "left_semi"
                )
            )
            self.hours.upsert(
                _summarize_unchanged_hours(spans.filter("NOT has_change")).unionByName(
                    change_summaries
                ),
                batch_label,
            )
        self.urls.upsert(
            _compute_url_states(
                self.hours.read(matching=new_visits.select("url").distinct())
            ),
            batch_label,
        )

    def read(self) -> DataFrame:
        return self.urls.read()


class CrawlActivityJob(StreamJob):
    """Sessionizes each site's captures into crawl periods separated by gaps of more than ``max_gap`` seconds.

    The stream aggregates by site and time slot of ``max_gap`` seconds. No such gap fits within a slot,
    so a period is a sequence of slots, and a late capture merges two periods just by filling a slot.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = 3600) -> None:
        super().__init__(spark, folder)
        self.max_gap = max_gap
        slot_schema = f"site string, slot bigint, started_at timestamp, ended_at timestamp, {_COUNTS_SCHEMA}"
        self.slots = self._keyed_table("slots", slot_schema, ["slot", "site"])

    def changes(self, meta_records: DataFrame) -> DataFrame:
        slot = expr(f"floor(unix_seconds(captured_at) / {self.max_gap}) AS slot")
        time_bounds = expr("min(captured_at) AS started_at"), expr(
            "max(captured_at) AS ended_at"
        )
        return (
            captures(meta_records).groupBy("site", slot).agg(*time_bounds, *_counts())
        )

    def apply(self, changes: DataFrame, batch_label: str) -> None:
        self.slots.upsert(changes, batch_label)

    def read(self) -> DataFrame:
        site_window = "OVER (PARTITION BY site ORDER BY slot)"
        return (
            self.slots.read()
            .withColumn(
                "silence",
                expr(
                    f"unix_seconds(started_at) - lag(unix_seconds(ended_at)) {site_window}"
                ),
            )
            .withColumn(
                "period", expr(f"count_if(silence > {self.max_gap}) {site_window}")
            )
            .groupBy("site", "period")
            .agg(
                expr("min(started_at) AS started_at"),
                expr("max(ended_at) AS ended_at"),
                expr("sum(n_captures) AS n_captures"),
                expr("sum(n_inactive) AS n_inactive"),
            )
            .drop("period")
        )


class OutageAlertJob(StreamJob):
    """Maintains an alert for each site and sliding window of days in which at least half of the fetches failed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        span_days: int = 7,
        min_captures: int = 5,
    ) -> None:
        super().__init__(spark, folder)
        self.span_days = span_days
        self.min_captures = min_captures
        alert_schema = f"site string, span_from date, {_COUNTS_SCHEMA}"
        self.alerts = self._keyed_table("alerts", alert_schema, ["site", "span_from"])

    def changes(self, meta_records: DataFrame) -> DataFrame:
        sliding_window = window("captured_at", f"{self.span_days} days", "1 day")
        window_counts = (
            captures(meta_records).groupBy("site", sliding_window).agg(*_counts())
        )
        return window_counts.withColumn("span_from", expr("date(window.start)"))

    def apply(self, changes: DataFrame, batch_label: str) -> None:
        # Counts only increase, so a window below these thresholds has never had an alert to delete.
        candidates = changes.filter(
            f"n_captures >= {self.min_captures} AND 2 * n_inactive >= {self.min_captures}"
        )
        self.alerts.upsert(
            candidates, batch_label, delete_if="2 * n_inactive < n_captures"
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


def _counts() -> tuple[Column, Column]:
    return expr("count(*) AS n_captures"), expr("count_if(NOT active) AS n_inactive")


def _aggregate_hourly_spans(visits: DataFrame) -> DataFrame:
    """Return the time range and one content ID per URL and hour. Visit order matters only if ``has_change`` is true."""
    return visits.groupBy("url", "slice").agg(
        expr("min(content) AS content"),
        expr("min(content) != max(content) AS has_change"),
        expr("min(captured_at) AS valid_from"),
        expr("max(captured_at) AS last_seen"),
    )


def _summarize_unchanged_hours(spans: DataFrame) -> DataFrame:
    """Build summaries for hours with a single content ID."""
    last_run = "struct(1L AS piece_no, content, valid_from, last_seen)"
    return spans.selectExpr(
        "url", "slice", "content AS first_content", f"{last_run} AS last"
    )


def _hour_summaries(visits: DataFrame) -> DataFrame:
    """Return the first content ID and last run per URL and hour. Skewed hours are processed in bounded slices."""
    records = deduplicate_with_counts(visits).withColumn(
        "slice", hours_since_epoch("captured_at")
    )
    sort_key = f"struct({', '.join(CAPTURE_ORDER)}, content)"
    is_run_start = "content IS DISTINCT FROM previous.content"
    last_run = f"""struct(
        count_if({is_run_start}) AS piece_no,
        max({sort_key}).content AS content,
        max(IF({is_run_start}, captured_at, NULL)) AS valid_from,
        max(captured_at) AS last_seen)"""
    return (
        SlicedWindow(["url", "slice"], CAPTURE_ORDER)
        .with_previous(records, "content")
        .groupBy("url", "slice")
        .agg(
            expr(f"min({sort_key}).content AS first_content"),
            expr(f"{last_run} AS last"),
        )
    )


def _compute_url_states(hours: DataFrame) -> DataFrame:
    continues_previous_run = (
        "first_content <=> lag(last.content) OVER (PARTITION BY url ORDER BY slice)"
    )
    return (
        hours.withColumn(
            "runs_begun", expr(f"last.piece_no - int({continues_previous_run})")
        )
        .groupBy("url")
        .agg(
            expr("max_by(last.content, slice) AS content"),
            expr("max(last.last_seen) AS last_seen"),
            expr("max(IF(runs_begun > 0, last.valid_from, NULL)) AS current_since"),
            expr("sum(runs_begun) - 1 AS n_changes"),
        )
    )
