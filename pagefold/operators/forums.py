"""Reconstruct forum threads from their archived versions and compute author statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, struct, transform

from pagefold.functions.dates import first_readable_date
from pagefold.functions.urls import is_forum_url, url_domain
from pagefold.operators.graph import with_mutual_flag
from pagefold.operators.skew import RunningAggregate, SlicedWindow, skew_join


def extract_posts(captures: DataFrame, replies: DataFrame) -> DataFrame:
    """Extract each thread's distinct posts with first and last seen times. An edited post counts as a new post."""
    url = col("url")
    capture_ranges = (
        captures.filter(is_forum_url(url))
        .groupBy("content", "url")
        .agg(
            expr("min(captured_at) AS first_seen"),
            expr("max(captured_at) AS last_seen"),
        )
        .withColumn("domain", url_domain(url))
        .filter("domain IS NOT NULL")
    )
    post_structs = transform(
        expr("filter(objects, o -> size(o.author) > 0 AND o.text IS NOT NULL)"),
        lambda item: struct(
            item["author"][0].alias("author"),
            first_readable_date(item["date"]).alias("posted_at"),
            item["text"].alias("text"),
        ),
    )
    posts_by_content = replies.select("content", inline(post_structs)).filter(
        "posted_at IS NOT NULL"
    )
    return (
        skew_join(capture_ranges, posts_by_content, "content")
        .groupBy("url", "domain", "author", "posted_at", "text")
        .agg(expr("min(first_seen) AS first_seen"), expr("max(last_seen) AS last_seen"))
    )


def build_threads(posts: DataFrame) -> DataFrame:
    """Number the posts in each thread and flag a post as removed if the thread was captured after it was last seen."""
    numbered = _thread_order().with_running(
        posts,
        post_no=RunningAggregate(F.sum, lit(1)),
        thread_last_seen=RunningAggregate(F.max, "last_seen", "whole"),
    )
    return numbered.selectExpr(
        "url",
        "post_no",
        *posts.columns[1:],
        "last_seen < thread_last_seen AS is_removed",
    )


def build_author_profiles(threads: DataFrame) -> DataFrame:
    """Summarize posts, threads and active period per domain and author. Posts are deduplicated across URLs."""
    return threads.groupBy("domain", "author").agg(
        expr("count(DISTINCT posted_at, sha2(text, 256)) AS n_posts"),
        expr("count(DISTINCT url) AS n_threads"),
        expr("count_if(post_no = 1) AS n_opened"),
        expr("min(posted_at) AS first_post"),
        expr("max(posted_at) AS last_post"),
        expr("count(DISTINCT date(posted_at)) AS n_active_days"),
    )


def rank_authors(profiles: DataFrame) -> DataFrame:
    """Add ``domain_rank`` by post count, sorting only each domain's distinct counts rather than all its authors."""
    n_higher = "sum(count) OVER (PARTITION BY domain ORDER BY n_posts DESC) - count"
    ranks = (
        profiles.groupBy("domain", "n_posts")
        .count()
        .withColumn("domain_rank", expr(f"1 + {n_higher}"))
    )
    return skew_join(profiles, ranks, ["domain", "n_posts"]).select(
        *profiles.columns, "domain_rank"
    )


def compute_author_cohorts(posts: DataFrame) -> DataFrame:
    """Compute monthly author retention per domain, with cohorts defined by the month of the first post."""
    author_months = posts.groupBy("domain", "author").agg(
        expr("collect_set(trunc(posted_at, 'month')) AS months")
    )
    return (
        author_months.selectExpr(
            "domain", "array_min(months) AS cohort", "explode(months) AS month"
        )
        .groupBy(
            "domain",
            "cohort",
            expr("int(months_between(month, cohort)) AS months_after"),
        )
        .agg(expr("count(*) AS n_active"))
        .withColumn(
            "cohort_size", expr("max(n_active) OVER (PARTITION BY domain, cohort)")
        )
        .withColumn("share", expr("n_active / cohort_size"))
    )


def build_reply_graph(posts: DataFrame) -> DataFrame:
    """Build per-domain edges from each post's author to the previous post's author, with reply counts and times."""
    replies = (
        _thread_order()
        .with_previous(posts, "author")
        .filter("author != previous.author")
        .selectExpr(
            "domain",
            "author",
            "previous.author AS replied_to",
            "posted_at",
            "sha2(text, 256) AS text_id",
        )
    )
    edges = replies.groupBy("domain", "author", "replied_to").agg(
        expr("count(DISTINCT posted_at, text_id) AS n_replies"),
        expr("min(posted_at) AS first_reply"),
        expr("max(posted_at) AS last_reply"),
    )
    return with_mutual_flag(edges, "author", "replied_to", "domain")


def _thread_order() -> SlicedWindow:
    return SlicedWindow(["url"], ["posted_at", "author", "text"])
