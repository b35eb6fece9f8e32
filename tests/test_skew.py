"""Tests that skew-aware joins and windows match their standard equivalents and split hot keys across partitions."""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction
from itertools import groupby
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from pagefold.operators import skew
from pagefold.operators.history import build_version_history
from pagefold.operators.quantiles import exact_quantiles
from pagefold.operators.skew import (
    RunningAggregate,
    SlicedWindow,
    mark_first,
    skew_join,
    top_per_group,
    with_balanced_slices,
)
from tests.support import physical_plan, rows, settings

WINDOW_SPEC = "PARTITION BY key ORDER BY at"


@pytest.fixture(scope="module")
def values():
    rng = Random(0)
    keys = ("hot",) * 6 + ("a", "b", None)
    positions = rng.sample(range(-900, 900), 500)
    return [
        (rng.choice(keys), position, rng.choice((None, *range(-9, 99))))
        for position in positions
    ]


@pytest.fixture(scope="module")
def table(spark, values):
    return spark.createDataFrame(values, "key string, at bigint, value bigint")


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 32)


@pytest.mark.parametrize("width", [None, 1, 25, 10_000])
def test_sliced_windows_match_standard_windows(table, width):
    window = SlicedWindow(["key"], ["at"], floor(col("at") / width) if width else None)
    sliced_df = window.with_running(
        window.with_previous(table, "value"),
        total=RunningAggregate(F.sum, "value"),
        earlier=RunningAggregate(F.max, "value", "before"),
        later=RunningAggregate(F.min, "value", "from_here"),
        overall=RunningAggregate(F.sum, "value", "whole"),
    )
    assert rows(
        sliced_df, "at", "previous.value", "total", "earlier", "later", "overall"
    ) == rows(
        table,
        "at",
        f"lag(value) OVER ({WINDOW_SPEC})",
        f"sum(value) OVER ({WINDOW_SPEC})",
        f"max(value) OVER ({WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"min(value) OVER ({WINDOW_SPEC} DESC)",
        "sum(value) OVER (PARTITION BY key)",
    )


def test_slices_are_balanced_when_all_rows_share_key_and_timestamp(spark):
    skewed_df = spark.range(8000).selectExpr("'hot' AS key", "0 AS at", "id")
    slice_sizes = rows(
        with_balanced_slices(skewed_df, ["key"], ["at", "id"], "slice")
        .groupBy("slice")
        .count()
    )
    assert max(size for _, size in slice_sizes) == 32


def test_mark_first_flags_first_row_per_key(table):
    marked_df = mark_first(table, ["key"], "at", "is_first")
    assert rows(marked_df, "at", "is_first") == rows(
        table, "at", f"row_number() OVER ({WINDOW_SPEC}) = 1"
    )


def test_top_per_group_applies_partial_limit_before_shuffle(table):
    assert ", 3, Partial" in physical_plan(top_per_group(table, ["key"], ["at"], 3))


def test_quantiles_are_exact(table, values):
    result_df = exact_quantiles(
        table,
        ["key"],
        "value",
        low=Fraction(1, 100),
        median=Fraction(1, 2),
        high=Fraction(9, 10),
    )
    for key, n_rows, n_values, *quantiles in rows(result_df):
        sorted_values = sorted(
            value
            for row_key, _, value in values
            if row_key == key and value is not None
        )
        assert (n_rows, n_values) == (
            sum(row_key == key for row_key, _, _ in values),
            len(sorted_values),
        )
        assert quantiles == [
            sorted_values[ceil(Fraction(percent, 100) * len(sorted_values)) - 1]
            for percent in (1, 50, 90)
        ]


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS note"
    )
    counts_df = facts_df.groupBy("key").count()
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        for joined_df, expect_split in (
            (skew_join(facts_df, counts_df, "key"), True),
            (facts_df.join(counts_df, "key"), False),
        ):
            result_df = (
                joined_df.groupBy("key")
                .agg(F.max("note"), F.max("count").alias("n"))
                .filter("n > 1")
            )
            assert [row.n for row in result_df.collect()] == [20_000]
            assert ("skew=true" in physical_plan(result_df)) == expect_split


@pytest.mark.parametrize("rows_per_slice", [1, 3, 16, 1000])
def test_version_history_is_independent_of_slice_boundaries(
    spark, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", rows_per_slice)
    rng = Random(rows_per_slice)
    timestamps = sorted(
        datetime(2010, 1, 1) + timedelta(seconds=rng.randrange(300)) for _ in range(400)
    )
    visits = [
        (ts, f"{index:04}", rng.choice("AAAABC")) for index, ts in enumerate(timestamps)
    ]
    visits = sorted(visits + rng.choices(visits, k=50))
    runs = [list(run) for _, run in groupby(visits, key=lambda visit: visit[2])]
    expected = [
        (
            index + 1,
            run[0][2],
            run[0][0],
            run[-1][0],
            runs[index + 1][0][0] if index + 1 < len(runs) else None,
            len(run),
            any(earlier_run[0][2] == run[0][2] for earlier_run in runs[:index]),
        )
        for index, run in enumerate(runs)
    ]
    captures_df = spark.createDataFrame(
        [(str(ts), *rest) for ts, *rest in visits], ["at", "record_id", "content"]
    )
    captures_df = captures_df.selectExpr(
        "*", "'u' AS url", "'s' AS crawl_session", "timestamp(at) AS captured_at"
    )
    assert rows(build_version_history(captures_df).drop("url")) == expected
