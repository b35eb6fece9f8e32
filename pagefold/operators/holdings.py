"""Archive statistics by facet and site, and integrity checks between captures and stored content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, hll_sketch_agg, sort_array

from pagefold.functions.text import media_type
from pagefold.operators.skew import skew_join, top_per_group

# Maps each facet to the bit that is set in the ``rolled_up`` bitmask when that facet is rolled up.
FACETS = {"corpus": 8, "media_type": 4, "client_lang": 2, "month": 1}

# 2**13 buckets give distinct counts a standard error of about 1.2 % in 4 kB.
SKETCH_PRECISION = 13

_MONTH = "left(string(capture_day), 7)"


def compute_facet_counts(
    captures: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute exact capture, URL and content counts for every facet combination, including all subtotals.

    A cube with two distinct counts would shuffle every capture 48 times. Instead, the few facet
    combinations of each URL or content are co-located and expanded into cube cells within the partition.
    This multiplies a task's rows by 16 after Spark has sized it, so set ``num_partitions`` for large inputs.
    """
    with_facets = captures.withColumns(
        {"media_type": media_type("mime_type"), "month": expr(_MONTH)}
    )
    items = with_facets.selectExpr(
        *(f"coalesce({facet}, '') AS {facet}" for facet in FACETS),
        "stack(2, true, url, false, content) AS (is_url, item)",
    )
    combinations = items.groupBy("item", "is_url", *FACETS).count()
    combinations = (
        combinations.repartition(num_partitions, "item")
        if num_partitions
        else combinations.repartition("item")
    )
    cells = combinations.withColumn(
        "rolled_up", expr(f"explode(sequence(0, {sum(FACETS.values())}))")
    ).withColumns(
        {
            facet: expr(f"IF(rolled_up & {bit} > 0, '*', {facet})")
            for facet, bit in FACETS.items()
        }
    )
    return (
        cells.groupBy("item", "is_url", "rolled_up", *FACETS)
        .agg(expr("sum(count) AS count"))
        .groupBy("rolled_up", *FACETS)
        .agg(
            expr("sum(IF(is_url, count, 0)) AS n_captures"),
            expr("count_if(is_url) AS n_urls"),
            expr("count_if(NOT is_url) AS n_contents"),
        )
    )


def monthly_sketches(captures: DataFrame) -> DataFrame:
    """Compute the capture count and HyperLogLog sketches of URLs and contents per site and month."""
    return captures.groupBy("site", expr(f"{_MONTH} AS month")).agg(
        expr("count(*) AS n_captures"),
        hll_sketch_agg("url", SKETCH_PRECISION).alias("urls"),
        hll_sketch_agg("content", SKETCH_PRECISION).alias("contents"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any number of runs into estimates per site and month, per site, per month and overall."""
    return (
        sketches.cube("site", "month")
        .agg(
            expr(
                "array('site_month', 'site', 'month', 'all')[int(grouping_id())] AS scope"
            ),
            expr("sum(n_captures) AS n_captures"),
            expr("hll_sketch_estimate(hll_union_agg(urls)) AS n_urls"),
            expr("hll_sketch_estimate(hll_union_agg(contents)) AS n_contents"),
        )
        .fillna("*")
        .select("scope", "site", "month", "n_captures", "n_urls", "n_contents")
    )


def audit_integrity(captures: DataFrame, data_records: DataFrame) -> DataFrame:
    """Count captures, stored copies and copies with a valid checksum per content id, without shuffling payloads."""
    copies = data_records.filter("kind = 'data'").selectExpr(
        "record_id AS content", "sha2(payload, 256) <=> record_id AS is_sound"
    )
    counts = (
        copies.unionByName(captures.select("content"), allowMissingColumns=True)
        .groupBy("content")
        .agg(
            expr("count_if(is_sound IS NULL) AS n_captures"),
            expr("count(is_sound) AS n_copies"),
            expr("count_if(is_sound) AS n_sound"),
        )
    )
    status_sql = """
        CASE WHEN n_copies = 0 THEN 'missing'
             WHEN n_sound = 0 THEN 'damaged'
             WHEN n_captures = 0 THEN 'orphan'
             ELSE 'ok'
        END"""
    return counts.withColumn("status", expr(status_sql))


def compute_site_storage(captures: DataFrame, page_sizes: DataFrame) -> DataFrame:
    """Compute each site's bytes fetched, bytes stored after deduplication, and bytes shared with no other site."""
    capture_counts = captures.groupBy("site", "content").count()
    exclusivity = capture_counts.groupBy("content").agg(
        expr("max(count) = sum(count) AS has_one_site")
    )
    contents = exclusivity.join(page_sizes, "content", "left").fillna(0)
    return (
        skew_join(capture_counts, contents, "content")
        .groupBy("site")
        .agg(
            expr("count(*) AS n_contents"),
            expr("sum(n_bytes * count) AS bytes_fetched"),
            expr("sum(n_bytes) AS bytes_stored"),
            expr("sum(IF(has_one_site, n_bytes, 0)) AS bytes_exclusive"),
        )
    )


def collect_rare_content_holders(
    captures: DataFrame, holder_column: str, max_holders: int
) -> DataFrame:
    """Collect the sorted ``holders`` (sites or URLs) of each content id that has at most ``max_holders``.

    More widespread content, such as error pages, is no evidence that its holders are related. Detecting
    it takes only ``max_holders + 1`` holders, so each group is capped at that size before collecting.
    """
    capped = top_per_group(
        captures.select("content", holder_column).distinct(),
        ["content"],
        [holder_column],
        max_holders + 1,
    )
    holder_lists = capped.groupBy("content").agg(
        sort_array(collect_list(holder_column)).alias("holders")
    )
    return holder_lists.filter(f"size(holders) <= {max_holders}")


def count_shared_contents(captures: DataFrame, max_sites: int) -> DataFrame:
    """Count the content ids shared by each pair of sites. A self-pair gives the size of the site's own set."""
    site_set_counts = (
        collect_rare_content_holders(captures, "site", max_sites)
        .groupBy("holders")
        .count()
    )
    return (
        site_set_counts.selectExpr("*", "posexplode(holders) AS (place, site_a)")
        .selectExpr(
            "count",
            "site_a",
            "explode(slice(holders, place + 1, size(holders))) AS site_b",
        )
        .groupBy("site_a", "site_b")
        .agg(expr("sum(count) AS n_shared"))
    )


def find_mirror_pairs(shared_counts: DataFrame) -> DataFrame:
    """Return the pairs of different sites from ``count_shared_contents`` with their overlap coefficient."""
    pairs = shared_counts.filter("site_a != site_b")
    for side in "ab":
        sizes = shared_counts.filter("site_a = site_b").selectExpr(
            f"site_{side}", f"n_shared AS n_{side}"
        )
        pairs = skew_join(pairs, sizes, f"site_{side}")
    return pairs.selectExpr(
        "site_a",
        "site_b",
        "n_shared",
        "n_a",
        "n_b",
        "n_shared / least(n_a, n_b) AS overlap",
    )
