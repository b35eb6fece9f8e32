"""Crawl metrics: session summaries, session diffs, crawl depth and revisit intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile_approx

from pagefold.functions.dates import hours_since_epoch, seconds_between
from pagefold.functions.sessions import parse_session_site, parse_session_time
from pagefold.functions.text import decimal_number
from pagefold.operators.captures import first_capture, last_capture
from pagefold.operators.skew import SlicedWindow, skew_join


def summarize_sessions(captures: DataFrame) -> DataFrame:
    """Summarize each crawl session: size, failures, time range, new contents and gap since the previous session."""
    sessions = captures.groupBy("crawl_session").agg(
        expr("count(*) AS n_captures"),
        expr("count_if(NOT active) AS n_inactive"),
        expr("count(DISTINCT url) AS n_urls"),
        expr("min(captured_at) AS first_captured"),
        expr("max(captured_at) AS last_captured"),
    )
    new_counts = (
        captures.groupBy("content")
        .agg(first_capture().alias("first"))
        .groupBy("first.crawl_session")
        .count()
    )
    return _with_previous_session(
        sessions.join(new_counts, "crawl_session", "left")
    ).select(
        "crawl_session",
        "site",
        "crawled_at",
        *sessions.columns[1:],
        expr("coalesce(count, 0) AS n_new_contents"),
        seconds_between("previous.crawled_at", "crawled_at").alias("gap_seconds"),
    )


def diff_sessions(captures: DataFrame) -> DataFrame:
    """Count each session's added, removed, changed and unchanged URLs relative to the site's previous session."""
    session_pairs = (
        _with_previous_session(captures.select("crawl_session").distinct())
        .filter("previous IS NOT NULL")
        .selectExpr("crawl_session", "previous.crawl_session AS previous_session")
    )
    latest_contents = (
        captures.filter("active")
        .groupBy(expr("crawl_session AS holder"), "url")
        .agg(last_capture("content")["content"].alias("content"))
    )
    pair_keys = session_pairs.selectExpr(
        "crawl_session", "explode(array(crawl_session, previous_session)) AS holder"
    )
    diff_counts = (
        skew_join(latest_contents, pair_keys, "holder")
        .groupBy("crawl_session", "url")
        .agg(
            expr("max(IF(holder = crawl_session, content, NULL)) AS after"),
            expr("max(IF(holder = crawl_session, NULL, content)) AS before"),
        )
        .groupBy("crawl_session")
        .agg(
            expr("count_if(before IS NULL) AS n_added"),
            expr("count_if(after IS NULL) AS n_gone"),
            expr("count_if(before != after) AS n_changed"),
            expr("count_if(before = after) AS n_same"),
        )
    )
    return session_pairs.join(diff_counts, "crawl_session", "left").fillna(0)


def profile_crawl_depth(captures: DataFrame) -> DataFrame:
    """Compute crawl depth statistics per site from the numeric crawl levels."""
    level_counts = (
        captures.groupBy("site", "level")
        .count()
        .withColumn("depth", decimal_number(col("level")))
    )
    n_numeric = "sum(IF(depth IS NULL, 0, count))"
    return level_counts.groupBy("site").agg(
        expr("sum(count) AS n_captures"),
        expr(f"{n_numeric} AS n_numeric"),
        expr("min(depth) AS min_level"),
        expr("max(depth) AS max_level"),
        expr(f"try_divide(sum(depth * count), {n_numeric}) AS mean_level"),
    )


def revisit_quantiles(captures: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate per-site quantiles of URL revisit intervals in seconds, within a rank error of ``1 / accuracy``."""
    visits = captures.select("site", "url", "captured_at").distinct()
    visit_window = SlicedWindow(
        ["site", "url"], ["captured_at"], hours_since_epoch("captured_at")
    )
    gap = seconds_between("previous.captured_at", "captured_at")
    return (
        visit_window.with_previous(visits, "captured_at")
        .filter("previous IS NOT NULL")
        .groupBy("site")
        .agg(
            expr("count(*) AS n_gaps"),
            percentile_approx(gap, [0.5, 0.9, 0.99], accuracy).alias("gaps"),
        )
        .selectExpr(
            "site", "n_gaps", "gaps[0] AS p50", "gaps[1] AS p90", "gaps[2] AS p99"
        )
    )


def _with_previous_session(sessions: DataFrame) -> DataFrame:
    session_columns = {
        "site": parse_session_site("crawl_session"),
        "crawled_at": parse_session_time("crawl_session"),
    }
    session_window = SlicedWindow(
        ["site"], ["crawled_at"], hours_since_epoch("crawled_at")
    )
    return session_window.with_previous(
        sessions.withColumns(session_columns), "crawl_session", "crawled_at"
    )
