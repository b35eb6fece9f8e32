"""Jobs for full-text search, event matching and term burst detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagefold.archive import Archive, SiteChoice
from pagefold.operators import search, stories
from pagefold.operators.documents import select_document_texts, get_latest_documents
from pagefold.operators.events import merge_by_title
from pagefold.operators.replies import reply_fragment_list
from pagefold.operators.selection import STANDARD_DATES, Dates
from pagefold.plans.run import Run
from pagefold.sinks.scratch import materialize, new_scratch_path
from pagefold.sinks.tables import write_table


def build_term_index(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
) -> DataFrame:
    """Write a positional inverted index of the current search documents to the ``term_index`` table.

    The table is sorted by term, so a lookup reads only the row groups whose range covers its term.
    The secondary sort on ID lets a very common term span multiple files.
    """
    postings_df = materialize(
        search.postings(_get_latest_texts(Run.over(spark, folder, sites, dates))),
        "postings",
    )
    index_df = search.with_document_frequency(
        postings_df, search.NUM_COMMON_TERMS
    ).orderBy("term", "id")
    return write_table(
        index_df, output or new_scratch_path(spark, "index"), "term_index"
    )


def search_fragments(
    spark: SparkSession,
    folder: str,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
    per_topic: int = 10,
) -> DataFrame:
    """Return the top distinct texts for each saved query in ``search_topics``, ranked by BM25."""
    run = Run.over(spark, folder, sites, dates)
    texts_df = materialize(
        search.tokenize_distinct_texts(_get_latest_texts(run)), "texts"
    )
    return search.find_top_matches(
        texts_df, run.archive.table("search_topics"), per_topic
    )


def merge_events_by_title(
    spark: SparkSession,
    folder: str,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
) -> DataFrame:
    """Deduplicate events by title across all versions, windows and sites, keeping the earliest source."""
    return merge_by_title(Run.over(spark, folder, sites, dates).events())


def similar_event_titles(
    spark: SparkSession,
    folder: str,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
    min_similarity: float = 0.7,
    max_days: int = 7,
) -> DataFrame:
    """Find pairs of events with near-duplicate titles dated within ``max_days`` of each other."""
    events_df = merge_events_by_title(spark, folder, sites, dates).select(
        "event_id", "title", "event_date"
    )
    term_sets_df = stories.build_title_term_sets(materialize(events_df, "events"))
    return stories.find_similar_titles(term_sets_df, min_similarity, max_days)


def term_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect weekly spikes in term frequency, based on when the texts were written."""
    return stories.detect_term_bursts(Archive(spark, folder).replies("text"))


def explain_bursts(
    spark: SparkSession,
    folder: str,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
    per_burst: int = 3,
) -> DataFrame:
    """Match each term burst to the dated events whose titles may explain it."""
    matches_df = stories.match_bursts_to_events(
        term_bursts(spark, folder), merge_events_by_title(spark, folder, sites, dates)
    )
    return stories.select_top_burst_matches(
        materialize(matches_df, "matches"), per_burst
    )


def _get_latest_texts(run: Run) -> DataFrame:
    with_pages_df = run.with_pages(run.versions())
    parsed_df = run.with_replies(
        with_pages_df, {"fragments": reply_fragment_list(col("objects"))}
    )
    return get_latest_documents(select_document_texts(parsed_df))
