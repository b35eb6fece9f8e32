"""Estimate when texts were written, as opposed to when they were captured."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, when

from pagefold.functions.dates import seconds_between
from pagefold.operators.captures import first_capture
from pagefold.operators.documents import DATE_LEVEL
from pagefold.operators.quantiles import exact_quantiles
from pagefold.operators.replies import reply_fragments
from pagefold.operators.skew import skew_join


def date_fragments(
    captures: DataFrame, page_dates: DataFrame, replies: DataFrame
) -> DataFrame:
    """Assign each captured fragment a ``best_date``: its own date, else the page's, else the first capture time.

    ``page_dates`` contains the ``content`` and ``page_published_date`` of every page.
    """
    first_captures = (
        captures.groupBy("content")
        .agg(first_capture("site", "url").alias("first"))
        .selectExpr(
            "content", "first.site", "first.url", "first.captured_at AS first_captured"
        )
    )
    contents = first_captures.join(page_dates.hint("merge"), "content").join(
        replies.hint("merge"), "content"
    )
    return reply_fragments(contents).selectExpr(
        "content",
        "frag_index",
        "site",
        "url",
        "sha2(frag_text, 256) AS frag_text_id",
        "first_captured",
        "coalesce(get(frag_date, 0), page_published_date, first_captured) AS best_date",
        f"{DATE_LEVEL} AS date_level",
        "frag_text",
        "page_published_date",
    )


def date_distinct_texts(
    dated_fragments: DataFrame, text_column: str = "frag_text_id"
) -> DataFrame:
    """Deduplicate texts per site, keeping the most reliable ``written`` date and the earliest ``archived`` date."""
    return (
        dated_fragments.filter(f"{text_column} IS NOT NULL")
        .groupBy("site", text_column)
        .agg(
            expr("min(struct(date_level, best_date)) AS best"),
            expr("min(first_captured) AS archived"),
        )
        .selectExpr(
            "site",
            text_column,
            "best.best_date AS written",
            "best.date_level",
            "archived",
        )
    )


def build_monthly_timeline(dated_fragments: DataFrame) -> DataFrame:
    """Count texts written and archived per site and month, with the running backlog of unarchived texts."""
    text_events = date_distinct_texts(dated_fragments).selectExpr(
        "site",
        "date_level",
        "stack(2, true, written, false, archived) AS (is_writing, moment)",
    )
    counts = text_events.groupBy("site", expr("trunc(moment, 'month') AS month")).agg(
        expr("count_if(is_writing) AS n_written"),
        expr("count_if(is_writing AND date_level = 1) AS n_self_dated"),
        expr("count_if(NOT is_writing) AS n_archived"),
    )
    return counts.withColumn(
        "backlog",
        expr("sum(n_written - n_archived) OVER (PARTITION BY site ORDER BY month)"),
    )


def archiving_lag_quantiles(dated_fragments: DataFrame) -> DataFrame:
    """Compute exact quantiles of the lag in seconds from stated date to first capture, per site and date level."""
    lag = seconds_between("best_date", "first_captured")
    lags = dated_fragments.filter("date_level < 3").withColumn(
        "lag", when(lag >= 0, lag)
    )
    quantiles = {
        "median_lag": Fraction(1, 2),
        "p90_lag": Fraction(9, 10),
        "max_lag": Fraction(1),
    }
    return exact_quantiles(lags, ["site", "date_level"], "lag", **quantiles).selectExpr(
        "site",
        "date_level",
        "n_rows AS n_fragments",
        "n_rows - n_values AS n_future",
        *quantiles,
    )


def compute_text_lifespans(captures: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute first and last seen times, first URL, and content and URL counts per site and text.

    ``texts`` contains the text IDs of each content.
    """
    capture_ranges = captures.groupBy("content", "site", "url").agg(
        expr("min(captured_at) AS first_seen"), expr("max(captured_at) AS last_seen")
    )
    return (
        skew_join(capture_ranges, texts, "content")
        .withColumn("frag_text_id", explode("texts"))
        .groupBy("frag_text_id", "site")
        .agg(
            expr("min(struct(first_seen, url)) AS first"),
            expr("max(last_seen) AS last_seen"),
            expr("count(DISTINCT content) AS n_contents"),
            expr("count(DISTINCT url) AS n_urls"),
        )
        .selectExpr(
            "site",
            "frag_text_id",
            "first.first_seen",
            "last_seen",
            "first.url AS first_url",
            "n_contents",
            "n_urls",
        )
    )
