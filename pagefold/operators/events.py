"""Extract events from pages, using the page title and the earliest date stated on the page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    concat_ws,
    count_distinct,
    expr,
    transform,
    translate,
)

from pagefold.functions.dates import first_readable_date, format_iso_timestamp
from pagefold.functions.text import sha256_id
from pagefold.functions.urls import url_domain

EVENT_SCHEMA = "window_from date, content string, event_id string, title string, url string, event_date timestamp, line string"


def event_date(date_strings: Column) -> Column:
    """Return the earliest of the fragments' first parseable dates, given one array of date strings per fragment."""
    return array_min(transform(date_strings, first_readable_date))


def build_event_columns(dated_versions: DataFrame) -> DataFrame:
    """Build event columns from versions with ``page_title`` and ``event_date``; ``line`` is ``id;title;url;date``."""
    title = col("page_title")
    line = concat_ws(
        ";",
        sha256_id(title),
        translate(title, ";", ","),
        "url",
        format_iso_timestamp("event_date"),
    )
    return dated_versions.select(
        "window_from",
        "content",
        sha256_id(title).alias("event_id"),
        title.alias("title"),
        "url",
        "event_date",
        line.alias("line"),
    )


def extract_page_events(dated_versions: DataFrame) -> DataFrame:
    """Return one event per version that has both a title and a date."""
    return build_event_columns(
        dated_versions.filter("page_title IS NOT NULL AND event_date IS NOT NULL")
    )


def merge_by_title(events: DataFrame) -> DataFrame:
    """Aggregate events by title, with the earliest source, latest date and distinct content, URL and domain counts."""
    merged = events.groupBy("event_id", "title").agg(
        expr("min(struct(event_date, url)) AS first"),
        expr("max(event_date) AS latest_date"),
        expr("count(DISTINCT content) AS n_contents"),
        expr("count(DISTINCT url) AS n_urls"),
        count_distinct(url_domain(col("url"))).alias("n_domains"),
    )
    return merged.selectExpr(
        "event_id",
        "title",
        "first.event_date",
        "latest_date",
        "first.url",
        "n_contents",
        "n_urls",
        "n_domains",
    )
