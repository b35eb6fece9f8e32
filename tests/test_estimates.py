"""Check that approximate results are within their stated error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from pagefold.archive import Archive
from pagefold.operators import holdings, membership
from pagefold.operators.links import find_frequent_hrefs
from pagefold.operators.membership import IdBloomFilter
from pagefold.plans import indexing, inventory, links
from pagefold.plans.sql import compose_query
from tests.support import query, rows


@pytest.fixture(params=["odd_archive", "sample_archive", "empty_archive"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(folder, sql):
    return query(folder, compose_query(sql))[1]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(membership, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    ids = spark.range(150_000).selectExpr(
        "sha2(string(id), 256) AS content", "id < 50000 AS is_wanted"
    )
    bloom_filter = IdBloomFilter.build(ids.filter("is_wanted"), "content")
    match_counts = dict(
        rows(bloom_filter.keep_probable(ids, "content").groupBy("is_wanted").count())
    )
    assert match_counts[True] == 50_000 and match_counts[False] < 0.04 * 100_000
    assert bloom_filter.n_bytes < 1.1 * 50_000


def test_prefilter_retains_all_selected_content(spark, folder):
    counts_sql = (
        "SELECT record_id, count(*) FROM data_records WHERE kind = 'data' GROUP BY ALL"
    )
    candidates = set(query(folder, counts_sql)[1])
    selected = set(
        run_exact_query(
            folder,
            f"{counts_sql} HAVING record_id IN (SELECT content FROM selected_captures)",
        )
    )
    retained = set(rows(indexing.prefilter_content(spark, folder)))
    assert selected <= retained <= candidates
    assert len(retained - selected) <= 0.05 * len(candidates - selected) + 10


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact_counts = run_exact_query(
        folder,
        """SELECT coalesce(site, '*'), coalesce(month, '*'), count(*), count(DISTINCT url), count(DISTINCT content)
           FROM (SELECT *, strftime(captured_at, '%Y-%m') AS month FROM captures)
           GROUP BY CUBE (site, month) HAVING count(*) > 0""",
    )
    estimates = inventory.approx_archive_counts(spark, folder)
    scopes = {
        (False, False): "site_month",
        (False, True): "site",
        (True, False): "month",
        (True, True): "all",
    }
    for estimate, exact in zip(
        rows(estimates, *estimates.columns[1:], "scope"), exact_counts, strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:5] == pytest.approx(exact[3:], rel=0.05, abs=1)
        assert estimate[5] == scopes[exact[0] == "*", exact[1] == "*"]


def test_sketches_from_separate_runs_are_mergeable(spark, odd_archive):
    captures = Archive(spark, odd_archive).captures()
    active, inactive = (
        holdings.monthly_sketches(captures.filter(predicate))
        for predicate in ("active", "NOT active")
    )
    full = holdings.monthly_sketches(captures)
    assert rows(holdings.estimate_distinct_counts(active.union(inactive))) == rows(
        holdings.estimate_distinct_counts(full)
    )


def test_revisit_quantiles_are_within_rank_error(spark, folder):
    exact_gaps = run_exact_query(
        folder,
        """SELECT site, list(gap ORDER BY gap) FROM (
               SELECT site, epoch(captured_at - lag(captured_at) OVER (PARTITION BY site, url ORDER BY captured_at)) gap
               FROM captures
           ) WHERE gap > 0 GROUP BY site""",
    )
    estimates = rows(inventory.approx_revisit_quantiles(spark, folder))
    for (site, n_gaps, *quantiles), (expected_site, gaps) in zip(
        estimates, exact_gaps, strict=True
    ):
        assert (site, n_gaps) == (expected_site, len(gaps))
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(bisect_left(gaps, value) + 1, bisect_right(gaps, value) + 1)
            assert any(
                abs(rank - probability * n_gaps) <= 0.01 * n_gaps + 1 for rank in ranks
            )


def assert_frequency_estimates(estimates_df, exact_counts):
    total = sum(exact_counts.values())
    estimates = dict(
        rows(
            estimates_df.filter(f"n_total = {total} AND href_id = sha2(href, 256)"),
            "href",
            "n_estimate",
        )
    )
    assert {
        href for href, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for href, estimate in estimates.items():
        assert exact_counts[href] >= 0.001 * total >= abs(estimate - exact_counts[href])


def test_approx_top_links_are_within_tolerance(spark, folder):
    hrefs_sql = "SELECT unnest(frag_href) AS href FROM reply_fragments"
    counts_sql = (
        f"SELECT href, count(*) FROM ({hrefs_sql}) WHERE href <> '' GROUP BY href"
    )
    assert_frequency_estimates(
        links.approx_top_links(spark, folder), dict(run_exact_query(folder, counts_sql))
    )


def test_finds_top_links_when_cardinality_exceeds_sketch_capacity(spark):
    href_expr = "string(IF(id % 2 = 0, id, -floor(sqrt(id))))"
    fragments = spark.range(200_000, numPartitions=4).selectExpr(
        f"array({href_expr}) AS frag_href"
    )
    exact_counts = dict(
        rows(fragments.selectExpr("frag_href[0] AS href").groupBy("href").count())
    )
    assert max(exact_counts.values()) > 0.002 * 200_000
    assert_frequency_estimates(find_frequent_hrefs(fragments, 0.002), exact_counts)


def test_size_capped_bloom_filter_keeps_all_members_and_drops_most_others(spark):
    ids = spark.range(60_000)
    bloom_filter = IdBloomFilter.build(ids.filter("id < 20000"), "id", max_bytes=8192)
    matches = bloom_filter.keep_probable(ids, "id")
    n_true_positives, n_false_positives = matches.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert (bloom_filter.n_bytes, n_true_positives) == (
        8192,
        20_000,
    ) and n_false_positives < 12_000
