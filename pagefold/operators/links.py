"""Build and analyse the archive's timestamped link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    spark_partition_id,
    transform,
)

from pagefold.functions.dates import hours_since_epoch, seconds_between
from pagefold.functions.text import sha256_id
from pagefold.functions.urls import is_web_url, resolve_link, url_domain, without_anchor
from pagefold.operators.captures import first_capture
from pagefold.operators.graph import with_mutual_flag
from pagefold.operators.skew import (
    RunningAggregate,
    SlicedWindow,
    skew_join,
    top_per_group,
)

# Sketches are pre-aggregated into this many groups so that no single task has to merge them all.
_SKETCH_GROUPS = 256


def resolve_links(captures: DataFrame, replies: DataFrame) -> DataFrame:
    """Return one row per linked pair of absolute web URLs, with first-seen and last-seen timestamps."""
    sources = (
        captures.filter(is_web_url(col("url")))
        .groupBy("content", without_anchor("url").alias("source_url"))
        .agg(
            expr("min(captured_at) AS first_seen"),
            expr("max(captured_at) AS last_seen"),
        )
    )
    unresolved_hrefs = transform(
        expr("flatten(array_compact(objects.href))"), without_anchor
    )
    hrefs = replies.select("content", array_distinct(unresolved_hrefs).alias("hrefs"))
    # Deduplicate targets within each row so that count(*) below counts distinct content ids.
    targets = array_distinct(
        transform("hrefs", lambda href: resolve_link(col("source_url"), href))
    )
    return (
        skew_join(sources, hrefs, "content")
        .withColumn("target_url", explode(targets))
        .filter(is_web_url(col("target_url")) & expr("target_url != source_url"))
        .groupBy("source_url", "target_url")
        .agg(
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
            expr("count(*) AS n_contents"),
        )
    )


def build_domain_graph(links: DataFrame) -> DataFrame:
    """Aggregate cross-domain links into directed edges between domains."""
    domain_columns = {
        f"{side}_domain": url_domain(col(f"{side}_url"))
        for side in ("source", "target")
    }
    edges = (
        links.withColumns(domain_columns)
        .filter(
            "source_domain != target_domain AND source_domain != '' AND target_domain != ''"
        )
        .groupBy(*domain_columns)
        .agg(
            expr("count(*) AS n_links"),
            expr("count(DISTINCT source_url) AS n_source_urls"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
        )
    )
    return with_mutual_flag(edges, *domain_columns)


def find_nearest_captures(links: DataFrame, captures: DataFrame) -> DataFrame:
    """Match each link to the capture of its target that is nearest to ``first_seen`` (a nearest as-of join).

    Joining on the URL would pair every link to a page with every capture of it. Instead, the distinct
    lookup timestamps and the captures, deduplicated per second, are unioned into one timeline per URL,
    and each lookup compares the previous and next capture. ``links`` is read twice.
    """
    target_captures = (
        captures.groupBy(expr("captured_at AS moment"), expr("url AS target_url"))
        .agg(first_capture("content").alias("first"))
        .selectExpr("target_url", "moment", "struct(moment, first.content) AS visit")
    )
    lookup_times = links.selectExpr("target_url", "first_seen AS moment").distinct()
    timeline = SlicedWindow(
        ["target_url"], ["moment", "visit"], hours_since_epoch("moment")
    ).with_running(
        target_captures.unionByName(lookup_times, allowMissingColumns=True),
        before=RunningAggregate(F.max, "visit"),
        after=RunningAggregate(F.min, "visit", "from_here"),
    )
    nearest = timeline.filter("visit IS NULL").selectExpr(
        "target_url",
        "moment AS first_seen",
        "IF(before IS NULL OR after.moment - moment < moment - before.moment, after, before) AS nearest",
    )
    return skew_join(links, nearest, ["target_url", "first_seen"]).select(
        "source_url",
        "target_url",
        "first_seen",
        expr("nearest.content AS target_content"),
        expr("nearest.moment AS target_captured"),
        seconds_between("first_seen", "nearest.moment").alias("drift_seconds"),
    )


def find_missing_targets(
    links: DataFrame, captures: DataFrame, max_per_domain: int
) -> DataFrame:
    """Return each domain's most linked URLs that have no active capture."""
    inlink_counts = links.groupBy("target_url").agg(
        count_distinct(url_domain(col("source_url"))).alias("n_domains"),
        expr("count(*) AS n_urls"),
    )
    captured_urls = captures.groupBy(expr("url AS target_url")).agg(
        expr("bool_or(active) AS was_alive")
    )
    missing = (
        inlink_counts.join(captured_urls, "target_url", "left")
        .filter("was_alive IS NOT TRUE")
        .withColumn("target_domain", url_domain(col("target_url")))
    )
    order_by = [desc("n_domains"), desc("n_urls"), "target_url"]
    return top_per_group(
        missing, ["target_domain"], order_by, max_per_domain
    ).selectExpr(
        "target_url",
        "target_domain",
        "place",
        "n_domains",
        "n_urls",
        "was_alive IS NOT NULL AS was_tried",
    )


def find_frequent_hrefs(fragments: DataFrame, min_share: float) -> DataFrame:
    """Find the raw hrefs that make up at least ``min_share`` of all links, using a single-pass top-k sketch.

    No href below half that share is reported. The count error is at most a fifth of that share.
    """
    max_items_tracked = int(20 / min_share)
    top_k = int(2 / min_share)
    hrefs = fragments.selectExpr("explode(frag_href) AS href").filter("href != ''")
    sketches = (
        hrefs.withColumn("group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(href, {max_items_tracked}) AS sketch"),
            expr("count(*) AS n_total"),
        )
    )
    # Group by a constant so that empty input produces no rows instead of an empty sketch.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        expr("sum(n_total) AS n_total"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (href, n_estimate)",
            "n_total",
        )
        .filter(f"n_estimate >= {0.75 * min_share} * n_total")
        .select("href", sha256_id("href").alias("href_id"), "n_estimate", "n_total")
    )
