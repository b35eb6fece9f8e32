"""Jobs that track changes to URLs and texts over time."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagefold.archive import Archive
from pagefold.functions.html import extract_published_date
from pagefold.operators import dating, history
from pagefold.operators.replies import extract_text_ids
from pagefold.operators.selection import STANDARD_DATES
from pagefold.sinks.scratch import materialize


def url_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each URL's history as consecutive periods in which it served the same content."""
    return history.build_version_history(Archive(spark, folder).active_captures())


def version_fragment_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Count the texts added, removed and retained each time a URL's content changed."""
    archive = Archive(spark, folder)
    text_ids = materialize(extract_text_ids(archive.replies("text")), "texts")
    return history.count_text_changes(
        history.compute_content_runs(archive.active_captures()), text_ids
    )


def archive_snapshots(
    spark: SparkSession, folder: str, days: Iterable[str | date] = STANDARD_DATES
) -> DataFrame:
    """Return every URL's last known content as of the start of each given day."""
    return history.build_snapshots(
        Archive(spark, folder).captures(),
        [date.fromisoformat(str(day)) for day in days],
    )


def vanished_urls(
    spark: SparkSession, folder: str, min_failed_days: int = 3
) -> DataFrame:
    """Find pages that disappeared from the live web, and flag whether their last version is archived."""
    archive = Archive(spark, folder)
    return history.find_vanished_urls(
        archive.captures(), archive.page_sizes(), min_failed_days
    )


def date_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Return every archived fragment with its best known date and the source of that date."""
    return dated_fragments(Archive(spark, folder)).drop(
        "frag_text", "page_published_date"
    )


def fragment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare when texts were written with when they were archived, per site and month."""
    return dating.build_monthly_timeline(dated_fragments(Archive(spark, folder)))


def archiving_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-site quantiles of the lag between a fragment's stated date and its first capture."""
    return dating.archiving_lag_quantiles(dated_fragments(Archive(spark, folder)))


def fragment_lifespans(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each distinct text was first and last seen on a site, and on how many pages."""
    archive = Archive(spark, folder)
    return dating.compute_text_lifespans(
        archive.active_captures(), extract_text_ids(archive.replies("text"))
    )


def dated_fragments(archive: Archive) -> DataFrame:
    """Return the archive's fragments with their dates, text and page publication time."""
    published_dates = archive.page_facts(
        {"page_published_date": extract_published_date(col("html"))}
    )
    return dating.date_fragments(archive.captures(), published_dates, archive.replies())
