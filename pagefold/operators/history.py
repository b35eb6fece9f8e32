"""URL history: content versions, text changes, point-in-time snapshots and dead URLs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pagefold.operators.captures import CAPTURE_ORDER, last_capture
from pagefold.operators.skew import mark_first, skew_join, with_balanced_slices


def deduplicate_with_counts(captures: DataFrame) -> DataFrame:
    """Deduplicate captures and add an occurrence ``count``, since duplicates cannot be ordered deterministically."""
    return captures.groupBy("url", *CAPTURE_ORDER, "content").count()


def compute_partial_runs(counted_captures: DataFrame) -> DataFrame:
    """Group consecutive captures with the same content within each URL and ``slice``, numbered by ``piece_no``."""
    slice_window = f"OVER (PARTITION BY slice, url ORDER BY {', '.join(CAPTURE_ORDER)})"
    return (
        counted_captures.withColumn(
            "is_start", expr(f"content IS DISTINCT FROM lag(content) {slice_window}")
        )
        .withColumn("piece_no", expr(f"count_if(is_start) {slice_window}"))
        .groupBy("url", "slice", "piece_no", "content")
        .agg(
            expr("min(captured_at) AS valid_from"),
            expr("max(captured_at) AS last_seen"),
            expr("sum(count) AS n_captures"),
        )
    )


def compute_content_runs(captures: DataFrame) -> DataFrame:
    """Return one row per *run*, a maximal sequence of a URL's consecutive captures with the same content.

    Captures can be heavily skewed toward URLs such as home pages, so runs are first computed per slice.
    Only the first and last partial run of each slice share a per-URL window, where they are merged across
    slice boundaries and numbered. Interior runs are numbered relative to the last partial run of their slice.
    """
    slice_window = "OVER (PARTITION BY slice, url ORDER BY piece_no)"
    partial_runs = compute_partial_runs(
        with_balanced_slices(
            deduplicate_with_counts(captures), ["url"], CAPTURE_ORDER, "slice"
        )
    ).selectExpr(
        "*",
        f"lag(content) {slice_window} AS previous_content",
        f"lead(valid_from) {slice_window} AS valid_to",
    )
    cross_slice_window = "OVER (PARTITION BY url, inside ORDER BY slice, piece_no)"
    run_increment = (
        "IF(piece_no = 1, int(content IS DISTINCT FROM previous_content), piece_no - 1)"
    )
    merged_runs = (
        partial_runs.withColumn(
            "inside",
            expr("IF(previous_content IS NULL OR valid_to IS NULL, NULL, slice)"),
        )
        .withColumns(
            {
                "previous_content": expr(
                    f"coalesce(previous_content, lag(content) {cross_slice_window})"
                ),
                "valid_to": expr(
                    f"coalesce(valid_to, lead(valid_from) {cross_slice_window})"
                ),
            }
        )
        .withColumn("run_no", expr(f"sum({run_increment}) {cross_slice_window}"))
        .groupBy("content", "url", "inside", "run_no")
        .agg(
            expr("min(struct(slice, piece_no, valid_from, previous_content)) AS first"),
            expr("max(struct(slice, piece_no, last_seen, valid_to)) AS last"),
            expr("sum(n_captures) AS n_captures"),
        )
    )
    offset = "max(IF(inside IS NULL, run_no - first.piece_no, NULL)) OVER (PARTITION BY first.slice, url)"
    return merged_runs.selectExpr(
        "url",
        f"IF(inside IS NULL, run_no, first.piece_no + {offset}) AS version_no",
        "content",
        "first.previous_content",
        "first.valid_from",
        "last.last_seen",
        "last.valid_to",
        "n_captures",
    )


def build_version_history(captures: DataFrame) -> DataFrame:
    """Return each URL's content runs, setting ``is_return`` when the URL reverts to previously served content."""
    runs = mark_first(
        compute_content_runs(captures).drop("previous_content"),
        ["content", "url"],
        "version_no",
        "is_first",
    )
    return runs.selectExpr("* EXCEPT (is_first)", "NOT is_first AS is_return")


def count_text_changes(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Count the texts added, removed and retained between consecutive runs, where both runs have texts."""
    changes = runs.filter("previous_content IS NOT NULL")
    previous_texts = texts.selectExpr(
        "content AS previous_content", "texts AS previous_texts"
    )
    joined = skew_join(
        skew_join(changes, texts, "content"), previous_texts, "previous_content"
    )
    return joined.withColumn(
        "n_kept", expr("bigint(size(array_intersect(texts, previous_texts)))")
    ).selectExpr(
        "url",
        "version_no",
        "content",
        "previous_content",
        "valid_from AS changed_at",
        "size(texts) - n_kept AS n_added",
        "size(previous_texts) - n_kept AS n_removed",
        "n_kept",
    )


def build_snapshots(captures: DataFrame, snapshot_dates: Iterable[date]) -> DataFrame:
    """Return each URL's latest capture before the start of each snapshot date, if that capture was active.

    Captures are reduced to one per URL and interval between dates, rather than replicated for every later date.
    """
    dates_sql = f"array({', '.join(f'DATE {str(day)!r}' for day in sorted(set(snapshot_dates)))})"
    latest_captures = (
        captures.withColumn(
            "period", expr(f"size(filter({dates_sql}, day -> day <= capture_day))")
        )
        .filter(f"period < size({dates_sql})")
        .groupBy("url", "period")
        .agg(last_capture("content", "active").alias("last"))
    )
    next_period = f"coalesce(lead(period) OVER (PARTITION BY url ORDER BY period), size({dates_sql}))"
    return (
        latest_captures.withColumn("replaced", expr(next_period))
        .filter("last.active")
        .withColumn(
            "as_of", expr(f"explode(slice({dates_sql}, period + 1, replaced - period))")
        )
        .selectExpr(
            "as_of",
            "url",
            "last.content",
            "last.captured_at",
            "datediff(as_of, last.captured_at) AS age_days",
        )
    )


def find_vanished_urls(
    captures: DataFrame, page_sizes: DataFrame, min_failed_days: int = 3
) -> DataFrame:
    """Find URLs with failed fetches on at least ``min_failed_days`` distinct days since their last active capture."""
    last_active = (
        captures.filter("active")
        .groupBy("url")
        .agg(last_capture("site", "content").alias("last"))
        .selectExpr(
            "url", "last.site", "last.captured_at AS last_alive", "last.content"
        )
    )
    failures = skew_join(
        captures.filter("NOT active").select("url", "captured_at", "capture_day"),
        last_active,
        "url",
    )
    vanished_urls = (
        failures.filter("captured_at > last_alive")
        .groupBy(*last_active.columns)
        .agg(
            expr("min(captured_at) AS gone_since"),
            expr("count(DISTINCT capture_day) AS n_failed_days"),
        )
        .filter(f"n_failed_days >= {min_failed_days}")
    )
    return skew_join(vanished_urls, page_sizes, "content", "left").selectExpr(
        "url",
        "site",
        "last_alive",
        "content AS last_content",
        "gone_since",
        "n_failed_days",
        "n_bytes IS NOT NULL AS is_preserved",
    )
