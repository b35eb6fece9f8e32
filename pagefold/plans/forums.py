"""Jobs that analyze archived forums: posts, authors and reply graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagefold.archive import Archive
from pagefold.operators import forums, graph
from pagefold.sinks.scratch import materialize


def forum_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every thread from all its versions as deduplicated, ordered posts, including deleted ones."""
    return forums.build_threads(_load_posts(spark, folder))


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forum's authors with their post count, thread count and active period, ranked by post count."""
    return forums.rank_authors(
        materialize(forums.build_author_profiles(forum_posts(spark, folder)), "authors")
    )


def author_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute author retention, with cohorts defined by the month of each author's first post."""
    return forums.compute_author_cohorts(_load_posts(spark, folder))


def author_reply_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Build each forum's reply graph, linking each post's author to the author of the preceding post."""
    return forums.build_reply_graph(_load_posts(spark, folder))


def author_communities(
    spark: SparkSession, folder: str, iterations: int = 10
) -> DataFrame:
    """Detect communities in the reply graph by label propagation, each labeled with one author's name."""
    edges = author_reply_graph(spark, folder).selectExpr(
        "struct(domain, author) AS source",
        "struct(domain, replied_to AS author) AS target",
        "n_replies AS weight",
    )
    members = graph.with_group_size(
        graph.propagate_labels(edges, iterations), "label", "community_size"
    )
    return members.selectExpr(
        "node.domain", "node.author", "label.author AS community", "community_size"
    )


def _load_posts(spark: SparkSession, folder: str) -> DataFrame:
    archive = Archive(spark, folder)
    return forums.extract_posts(
        archive.active_captures(), archive.replies("author", "text")
    )
