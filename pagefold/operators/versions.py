"""Aggregation of captures into versions.

A *version* is one distinct content within one date window, regardless of how often or under how
many URLs it was fetched.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    isnotnull,
    pmod,
    sort_array,
    struct,
)

from pagefold.functions.binding import with_column_once
from pagefold.functions.sessions import parse_session_time
from pagefold.operators.captures import first_capture, last_capture
from pagefold.operators.skew import RunningAggregate, SlicedWindow, skew_join

VERSION_KEY = ("window_from", "content")

# Attributes taken from a version's latest capture, even when null.
LATEST_ATTRIBUTES = (
    "url",
    "active",
    "corpus",
    "mime_type",
    "client_country",
    "client_lang",
)

VERSION_SCHEMA = (
    "window_from date, content string, n_captures bigint, first_captured timestamp, last_captured timestamp, "
    "first_crawled timestamp, last_crawled timestamp, url string, active boolean, corpus string, "
    "mime_type string, client_country string, client_lang string"
)

# Histories are sorted in time-based chunks of roughly this many captures.
CAPTURES_PER_CHUNK = 2**14
# Histories of up to this many captures are stored inline in the version row.
SHORT_HISTORY = 2**8
# Number of hash buckets for version lookups, which bounds the broadcast size.
VERSION_SLOTS = 2**22

_HISTORY_ENTRY_KEY = ("captured_at", "crawl_session")
# The capture columns required to build a history.
HISTORY_COLUMNS = (*VERSION_KEY, *_HISTORY_ENTRY_KEY)


def fold_versions(captures: DataFrame) -> DataFrame:
    """Aggregate captures into one row per version, with its first and last capture.

    Partial aggregation runs before the shuffle, so even a content with billions of captures shuffles
    only one row per task. Also supports streaming DataFrames.
    """
    # Spark sorts fastest when the leading key has high cardinality.
    aggregated = captures.groupBy("content", "window_from").agg(
        expr("count(*) AS n_captures"),
        first_capture().alias("first"),
        last_capture(*LATEST_ATTRIBUTES).alias("last"),
    )
    crawl_times = {
        f"{bound}_crawled": parse_session_time(f"{bound}.crawl_session")
        for bound in ("first", "last")
    }
    return aggregated.withColumns(crawl_times).selectExpr(
        *VERSION_KEY,
        "n_captures",
        "first.captured_at AS first_captured",
        "last.captured_at AS last_captured",
        *crawl_times,
        *(f"last.{attribute}" for attribute in LATEST_ATTRIBUTES),
    )


def build_history_entries(captures: DataFrame) -> DataFrame:
    """Count captures per version, capture time and crawl session as ``n_captures``."""
    return captures.groupBy(*_HISTORY_ENTRY_KEY, *VERSION_KEY).agg(
        expr("count(*) AS n_captures")
    )


def with_short_histories(versions: DataFrame, captures: DataFrame) -> DataFrame:
    """Add ``has_history`` and, where it is true, the sorted ``history`` of all the version's captures.

    Versions with more than ``SHORT_HISTORY`` captures, and the few that share a hash bucket with one,
    are left to ``with_histories``. ``versions`` is read twice.
    """
    short_history_captures = filter_captures_by_hash_bucket(
        captures, versions.filter(f"n_captures > {SHORT_HISTORY}"), "left_anti"
    )
    entry = struct(*_HISTORY_ENTRY_KEY, expr("1L AS n_captures"))
    join_keys = ["content", "window_from"]
    histories = short_history_captures.groupBy(join_keys).agg(
        sort_array(collect_list(entry)).alias("history")
    )
    return versions.join(histories.hint("merge"), join_keys, "left").withColumn(
        "has_history", isnotnull("history")
    )


def filter_captures_by_hash_bucket(
    captures: DataFrame, versions: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the captures that share a hash bucket with any of ``versions``, without shuffling the captures.

    Hash collisions cause a few false positives. Pass ``left_anti`` to get the complement.
    """
    bucket = pmod(F.hash(*VERSION_KEY), VERSION_SLOTS)
    buckets = versions.select(bucket.alias("slot")).distinct()
    return captures.join(broadcast(buckets), bucket == col("slot"), how)


def with_histories(
    parts: DataFrame, entries: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add ``history``, the sorted array of all a version's entries, to each ``part`` of its ``n_parts``.

    ``entries`` comes from ``build_history_entries``. Entries of versions not in ``parts`` are dropped before
    aggregation. The rest are sorted in chunks across many tasks, and each part's task concatenates the chunks.
    An array over Spark's 2 GB row limit causes an error; ``number_captures`` has no such limit.
    ``parts`` is read twice.
    """
    versions = parts.filter("part = 0").selectExpr(
        *VERSION_KEY,
        "n_parts",
        "unix_seconds(first_captured) AS since",
        f"(unix_seconds(last_captured) - since + 1) * {CAPTURES_PER_CHUNK}D / n_captures AS slice_seconds",
    )
    time_slice = expr("floor((unix_seconds(captured_at) - since) / slice_seconds)")
    part_key = ["content", "window_from", "part"]
    chunks = (
        skew_join(entries, versions, VERSION_KEY)
        .groupBy("content", "window_from", "n_parts", time_slice)
        .agg(
            sort_array(collect_list(struct(*_HISTORY_ENTRY_KEY, "n_captures"))).alias(
                "chunk"
            )
        )
        .withColumn("part", expr("explode(sequence(0, n_parts - 1))"))
    )
    if num_partitions:
        parts = parts.repartition(num_partitions, *part_key)
        chunks = chunks.repartition(num_partitions, *part_key)
    histories = chunks.groupBy(part_key).agg(
        expr("flatten(sort_array(collect_list(chunk))) AS history")
    )
    return parts.join(histories.hint("merge"), part_key)


def number_captures(captures: DataFrame) -> DataFrame:
    """Return one row per entry in each version's history.

    Each row represents ``n_captures`` identical captures, starting at the 0-based offset ``place``.
    """
    history_window = SlicedWindow(("content", "window_from"), _HISTORY_ENTRY_KEY)
    return history_window.with_running(
        build_history_entries(captures), up_to=RunningAggregate(F.sum, "n_captures")
    ).select(
        *VERSION_KEY,
        expr("up_to - n_captures AS place"),
        *_HISTORY_ENTRY_KEY,
        parse_session_time("crawl_session").alias("crawled_at"),
        "n_captures",
    )


def join_content_attributes(
    versions: DataFrame,
    source: DataFrame,
    match_flag: str,
    attributes: Mapping[str, Column],
) -> DataFrame:
    """Left-join ``attributes`` onto the versions and flag matched rows in the column ``match_flag``.

    ``source`` must have one row per content. The attributes are evaluated once per source row.
    """
    attribute_struct = struct(
        *(value.alias(name) for name, value in attributes.items())
    )
    content_attributes = with_column_once(source, "_facts", attribute_struct).select(
        "content", "_facts"
    )
    # Force a sort-merge join: Spark estimates sizes from compressed files and might broadcast many times more data.
    joined = versions.join(content_attributes.hint("merge"), "content", "left")
    return joined.selectExpr(
        "* EXCEPT (_facts)", f"_facts IS NOT NULL AS {match_flag}", "_facts.*"
    )
