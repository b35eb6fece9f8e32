"""Build search documents, one per page version or one per fragment of a version."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, desc, expr, flatten, get, transform

from pagefold.functions.dates import format_iso_timestamp
from pagefold.functions.sessions import session_iso
from pagefold.functions.text import sha256_id
from pagefold.functions.urls import url_domain, url_space
from pagefold.operators.skew import top_per_group
from pagefold.operators.versions import (
    filter_captures_by_hash_bucket,
    build_history_entries,
    with_histories,
)

# The fields of the search collection and their types.
PAGE_FIELDS = {
    "window_from": "date",
    "archive_active": "boolean",
    "archive_corpus": "string",
    "archive_mime_type": "string",
    "archive_country": "string",
    "archive_lang": "string",
    "crawl_id": "array<string>",
    "crawl_date": "array<string>",
    "crawl_date_first": "string",
    "crawl_date_last": "string",
    "page_downl_id": "string",
    "page_downl_date": "array<string>",
    "page_downl_date_first": "string",
    "page_downl_date_last": "string",
    "page_domain": "string",
    "page_url": "string",
    "page_url_id": "string",
    "page_space": "string",
    "page_title": "string",
    "page_description": "string",
    "page_published_date": "timestamp",
    "page_publisher": "string",
}
FRAGMENT_FIELDS = {
    "frag_type": "array<string>",
    "frag_author": "array<string>",
    "frag_date": "array<timestamp>",
    "frag_date_first": "timestamp",
    "frag_href": "array<string>",
    "frag_href_id": "array<string>",
    "frag_ratio": "double",
    "frag_node": "array<string>",
    "frag_offset": "bigint",
    "frag_text": "string",
    "frag_text_id": "string",
    "frag_date_level": "string",
}
DOCUMENT_FIELDS = {"id": "string"} | PAGE_FIELDS | FRAGMENT_FIELDS
DOCUMENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in DOCUMENT_FIELDS.items()
)
# Array columns with one element per capture of the version.
CAPTURE_ARRAY_COLUMNS = ("crawl_id", "crawl_date", "page_downl_date")
# Target number of capture entries (captures x fragments) per task when splitting a version's fragments.
LISTED_PER_PART = 2**20

# Source of the best available date: 1 = fragment, 2 = page, 3 = capture.
DATE_LEVEL = "CASE WHEN size(frag_date) > 0 THEN 1 WHEN page_published_date IS NOT NULL THEN 2 ELSE 3 END"

_DOCUMENT_ID = "concat(page_downl_id, string(frag_index))"

_VERSION_FIELDS = {
    "active": "archive_active",
    "corpus": "archive_corpus",
    "mime_type": "archive_mime_type",
    "client_country": "archive_country",
    "client_lang": "archive_lang",
    "content": "page_downl_id",
    "url": "page_url",
}


def build_page_documents(
    paged_versions: DataFrame, history_entries: DataFrame
) -> DataFrame:
    """Build one document per version with a stored page, including its full capture history."""
    unsplit_versions = paged_versions.filter("has_page").selectExpr(
        "*", "0 AS part", "1 AS n_parts"
    )
    return _with_page_fields(
        with_histories(unsplit_versions, history_entries)
    ).selectExpr(*PAGE_FIELDS)


def fragment_documents(
    parsed_versions: DataFrame,
    history_entries: DataFrame,
    *extra_columns: str,
    partitions: int | None = None,
    together: Column | None = None,
) -> DataFrame:
    """Build one document per fragment of each version with a stored page, from ``fragments`` and ``n_fragments``.

    Every document includes its version's full capture history, so the fragments of frequently captured pages are
    split across tasks before the history is joined. ``together`` is an expression over the page fields that
    clusters documents with equal values into few tasks. That shuffle runs on versions, before the explode
    duplicates the page fields for every fragment.
    """
    n_parts = (
        f"int(least(n_fragments, ceil(n_captures * n_fragments / {LISTED_PER_PART})))"
    )
    parts = (
        parsed_versions.filter("has_page AND n_fragments > 0")
        .withColumn("n_parts", expr(n_parts))
        .withColumn("part", expr("explode(sequence(0, n_parts - 1))"))
        .withColumn(
            "fragments",
            expr("filter(fragments, (fragment, place) -> place % n_parts = part)"),
        )
    )
    enriched_versions = _with_page_fields(
        with_histories(parts, history_entries, partitions)
    )
    if together is not None:
        enriched_versions = enriched_versions.withColumn("together", together).hint(
            "rebalance", col("together")
        )
    return _explode_fragments(enriched_versions, *extra_columns)


def build_documents_from_histories(
    versions_with_history: DataFrame, captures: DataFrame
) -> DataFrame:
    """The ``fragment_documents`` of parsed versions ``with_short_histories``, built where the versions lie.

    Only those whose lists are too long for that are shuffled, with their share of the ``selected`` captures.
    """
    valid_versions = versions_with_history.filter("has_page AND n_fragments > 0")
    fits_one_part = expr(
        f"has_history AND n_captures * n_fragments <= {LISTED_PER_PART}"
    )
    skewed = valid_versions.filter(~fits_one_part).drop("history")
    skewed_docs = fragment_documents(
        skewed, build_history_entries(filter_captures_by_hash_bucket(captures, skewed))
    )
    return skewed_docs.unionByName(
        _explode_fragments(_with_page_fields(valid_versions.filter(fits_one_part)))
    )


def select_document_texts(parsed_versions: DataFrame) -> DataFrame:
    """Select the keys, URL and text of each fragment document, without requiring page headers or histories."""
    stored_versions = parsed_versions.filter("has_page").withColumnsRenamed(
        _VERSION_FIELDS
    )
    fragments = stored_versions.selectExpr("*", "inline(fragments)")
    return fragments.selectExpr(
        f"{_DOCUMENT_ID} AS id", "window_from", "page_downl_id", "page_url", "frag_text"
    )


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document per ID, equivalent to indexing the windows into a search collection in order."""
    latest_first = [desc("window_from"), desc("page_downl_id")]
    return top_per_group(documents, ["id"], latest_first, 1).drop("place")


def find_failed_versions(parsed_versions: DataFrame) -> DataFrame:
    """Return the versions that produce no documents, each with the first matching failure reason."""
    reason = """
        CASE WHEN NOT has_page THEN 'no_page'
             WHEN NOT has_reply THEN 'no_reply'
             WHEN n_fragments IS NULL THEN 'bad_reply'
             WHEN n_fragments = 0 THEN 'no_fragments'
        END AS reason"""
    return parsed_versions.selectExpr(
        "window_from", "content", "url", "n_captures", reason
    ).filter("reason IS NOT NULL")


def _with_page_fields(versions: DataFrame) -> DataFrame:
    url = col("url")
    derived_columns = {
        "crawl_id": _repeat_per_capture(lambda entry: entry["crawl_session"]),
        "crawl_date": _repeat_per_capture(
            lambda entry: session_iso(entry["crawl_session"])
        ),
        "crawl_date_first": format_iso_timestamp("first_crawled"),
        "crawl_date_last": format_iso_timestamp("last_crawled"),
        "page_downl_date": _repeat_per_capture(
            lambda entry: format_iso_timestamp(entry["captured_at"])
        ),
        "page_downl_date_first": format_iso_timestamp("first_captured"),
        "page_downl_date_last": format_iso_timestamp("last_captured"),
        "page_domain": url_domain(url),
        "page_url_id": sha256_id(url),
        "page_space": url_space(url),
    }
    return versions.withColumns(derived_columns).withColumnsRenamed(_VERSION_FIELDS)


def _explode_fragments(enriched_versions: DataFrame, *extra_columns: str) -> DataFrame:
    fragments = enriched_versions.selectExpr(
        *PAGE_FIELDS, *extra_columns, "inline(fragments)"
    )
    return fragments.withColumns(
        {
            "id": expr(_DOCUMENT_ID),
            "frag_date_first": get("frag_date", 0),
            "frag_href_id": transform("frag_href", sha256_id),
            "frag_text_id": sha256_id("frag_text"),
            "frag_date_level": expr(f"string({DATE_LEVEL})"),
        }
    ).selectExpr(*DOCUMENT_FIELDS, *extra_columns)


def _repeat_per_capture(get_value: Callable[[Column], Column]) -> Column:
    return flatten(
        transform(
            "history", lambda x: array_repeat(get_value(x), x["n_captures"].cast("int"))
        )
    )
