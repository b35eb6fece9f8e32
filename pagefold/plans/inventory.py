"""Reports on archive contents and crawl activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pagefold.archive import Archive, SiteChoice
from pagefold.functions.text import sha256_id
from pagefold.functions.urls import is_forum_url, url_domain, url_space
from pagefold.operators import availability, crawls, holdings
from pagefold.operators.selection import (
    STANDARD_DATES,
    Dates,
    date_windows,
    filter_sites,
)
from pagefold.sinks.scratch import materialize, new_scratch_path
from pagefold.sinks.tables import write_table


def url_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every captured URL with its stable id, domain and site section."""
    url = col("url")
    url_columns = {
        "page_url_id": sha256_id(url),
        "page_domain": url_domain(url),
        "page_space": url_space(url),
    }
    return (
        Archive(spark, folder)
        .captures()
        .select(url)
        .distinct()
        .withColumns(url_columns)
    )


def forum_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return every captured URL with a forum thread flag and its capture count."""
    url_counts = (
        Archive(spark, folder)
        .captures()
        .groupBy("url")
        .agg(expr("count(*) AS n_captures"))
    )
    return url_counts.select(
        "url", is_forum_url(col("url")).alias("is_forum"), "n_captures"
    )


def crawl_level_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each site's crawl depth, including how many of its crawl level values are numeric."""
    return crawls.profile_crawl_depth(Archive(spark, folder).captures())


def crawl_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the size, failures, duration and new contents of each crawl session."""
    return crawls.summarize_sessions(Archive(spark, folder).captures())


def crawl_session_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each crawl of a site with the previous one: URLs added, removed, changed and unchanged."""
    return crawls.diff_sessions(Archive(spark, folder).captures())


def approx_revisit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-site quantiles of the interval between consecutive crawler visits to a URL."""
    return crawls.revisit_quantiles(Archive(spark, folder).captures())


def capture_days(
    spark: SparkSession, folder: str, sites: SiteChoice = None
) -> DataFrame:
    """Return the days on which each selected site was crawled, with the URL count and whether any URL was up."""
    archive = Archive(spark, folder)
    return availability.capture_days(
        filter_sites(archive.captures(), archive.sites(sites))
    )


def availability_calendar(
    spark: SparkSession,
    folder: str,
    period: Dates = (STANDARD_DATES[0], STANDARD_DATES[-1]),
) -> DataFrame:
    """Return each site's status for every day of the period: up, down or not crawled."""
    (window,) = date_windows(period)
    return availability.availability_calendar(Archive(spark, folder).captures(), window)


def archive_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Count captures, URLs and contents by corpus, media type, language and month, with all subtotals."""
    archive = Archive(spark, folder)
    return holdings.compute_facet_counts(
        archive.captures(), archive.n_tasks("captures")
    )


def approx_archive_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the table ``monthly_sketches`` and use it to estimate distinct URLs and contents by site and month.

    Tables from multiple runs can be unioned and passed to ``holdings.estimate_distinct_counts``.
    """
    sketches = holdings.monthly_sketches(Archive(spark, folder).captures())
    output = output or new_scratch_path(spark, "sketches")
    return holdings.estimate_distinct_counts(
        write_table(sketches, output, "monthly_sketches")
    )


def archive_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report for every content id whether its body is missing, corrupt, never captured or valid."""
    archive = Archive(spark, folder)
    return holdings.audit_integrity(archive.captures(), archive.table("data_records"))


def site_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's fetched bytes, stored bytes and bytes not shared with any other site."""
    archive = Archive(spark, folder)
    return holdings.compute_site_storage(archive.captures(), archive.page_sizes())


def mirror_sites(spark: SparkSession, folder: str, max_sites: int = 20) -> DataFrame:
    """Find pairs of sites that served identical contents.

    Contents found on more than ``max_sites`` sites are too common to count as evidence of mirroring.
    """
    shared_counts = holdings.count_shared_contents(
        Archive(spark, folder).active_captures(), max_sites
    )
    return holdings.find_mirror_pairs(materialize(shared_counts, "shared"))
