"""Jobs that build and analyse the archive's link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagefold.archive import Archive
from pagefold.functions.urls import is_front_page
from pagefold.operators import graph, links
from pagefold.operators.holdings import collect_rare_content_holders
from pagefold.operators.replies import reply_fragments
from pagefold.sinks.scratch import materialize


def resolve_links(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve all fragment links to absolute source and target URLs, with the times they were seen."""
    archive = Archive(spark, folder)
    return links.resolve_links(archive.active_captures(), archive.replies("href"))


def domain_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Build the domain-level link graph, with a weight and time range for each edge."""
    return links.build_domain_graph(resolve_links(spark, folder))


def link_nearest_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Match each link to the target version nearest in time and compute the time difference."""
    links_df = materialize(
        resolve_links(spark, folder).select("source_url", "target_url", "first_seen"),
        "links",
    )
    return links.find_nearest_captures(
        links_df, Archive(spark, folder).active_captures()
    )


def missing_link_targets(
    spark: SparkSession, folder: str, per_domain: int = 20
) -> DataFrame:
    """Return crawl candidates: each domain's most linked pages that have no active capture."""
    return links.find_missing_targets(
        resolve_links(spark, folder), Archive(spark, folder).captures(), per_domain
    )


def approx_top_links(
    spark: SparkSession, folder: str, min_share: float = 0.002
) -> DataFrame:
    """Return the most frequent raw hrefs with approximate counts."""
    return links.find_frequent_hrefs(
        reply_fragments(Archive(spark, folder).replies()), min_share
    )


def page_rank(spark: SparkSession, folder: str, iterations: int = 20) -> DataFrame:
    """Compute PageRank for every archived or linked URL in the link graph."""
    return graph.compute_page_rank(
        _load_url_edges(spark, folder), iterations
    ).withColumnRenamed("node", "url")


def domain_hubs_authorities(
    spark: SparkSession, folder: str, iterations: int = 20
) -> DataFrame:
    """Compute HITS hub and authority scores for each domain."""
    edges_df = domain_link_graph(spark, folder).selectExpr(
        "source_domain AS source", "target_domain AS target"
    )
    return graph.compute_hits(edges_df, iterations).withColumnRenamed("node", "domain")


def link_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each URL's click depth from the nearest archived front page, or null if unreachable."""
    edges_df = materialize(_load_url_edges(spark, folder), "edges")
    front_pages_df = (
        edges_df.filter(is_front_page(col("source")))
        .selectExpr("source AS node")
        .distinct()
    )
    nodes_df = edges_df.selectExpr("explode(array(source, target)) AS node").distinct()
    depths_df = nodes_df.join(
        graph.compute_shortest_paths(edges_df, front_pages_df), "node", "left"
    )
    return depths_df.selectExpr("node AS url", "depth", "parent AS parent_url")


def url_alias_groups(
    spark: SparkSession, folder: str, max_urls: int = 100
) -> DataFrame:
    """Group URLs transitively by shared content, ignoring content served by more than ``max_urls`` URLs."""
    content_urls_df = materialize(
        Archive(spark, folder).active_captures().select("content", "url").distinct(),
        "served",
    )
    aliases_df = collect_rare_content_holders(content_urls_df, "url", max_urls)
    components_df = graph.connected_components(
        aliases_df.selectExpr("holders[0] AS source", "explode(holders) AS target")
    )
    urls_df = (
        content_urls_df.selectExpr("url AS node")
        .distinct()
        .join(components_df, "node", "left")
    )
    groups_df = urls_df.selectExpr(
        "node AS url", "coalesce(component, node) AS group_url"
    )
    return graph.with_group_size(groups_df, "group_url", "group_size").select(
        "url", "group_url", "group_size"
    )


def _load_url_edges(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_links(spark, folder).selectExpr(
        "source_url AS source", "target_url AS target"
    )
