"""Jobs that parse archived pages and segmentation service replies."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagefold.archive import Archive
from pagefold.functions.html import extract_header_fields
from pagefold.operators.custom_parser import Parser, apply_parser
from pagefold.operators.pages import explode_html_fragments
from pagefold.operators.replies import parse_distinct_dates, reply_fragments
from pagefold.operators.segmentation import segment_pages
from pagefold.session import pickle_module_by_value
from pagefold.sinks.reports import ObservedCounts, write_report
from pagefold.sinks.scratch import new_scratch_path
from pagefold.sinks.tables import table_path, write_table

pickle_module_by_value(__name__)


def page_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title, description, publisher and publication time of every page."""
    return Archive(spark, folder).page_facts(extract_header_fields(col("html")))


def split_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Split each page's visible text into fragments at block-level tags."""
    fragments_df = explode_html_fragments(Archive(spark, folder).pages())
    return fragments_df.select(
        "content", "frag_index", "frag_offset", "frag_text", "frag_ratio"
    )


def fragment_markup(spark: SparkSession, folder: str) -> DataFrame:
    """Extract authors, dates, links, tag names and IDs from the markup of each HTML fragment."""
    return explode_html_fragments(Archive(spark, folder).pages()).drop(
        "frag_offset", "frag_text", "frag_ratio"
    )


def segment_pages_by_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Segment pages into posts, menus and paragraphs, keeping each post's author, date and text together."""
    archive = Archive(spark, folder)
    return segment_pages(
        archive.pages().repartition(archive.n_tasks("decoded_pages"), "content")
    )


def parse_fragment_replies(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write typed fragments from valid replies to the ``fragments`` table and report the unusable reply count."""
    output = output or new_scratch_path(spark, "parsed")
    observed = ObservedCounts(
        Archive(spark, folder).replies(),
        replies="count(*)",
        unusable="count_if(objects IS NULL)",
    )
    fragments_df = write_table(reply_fragments(observed.rows), output, "fragments")
    write_report(spark, table_path(output, "fragments"), observed.counts())
    return fragments_df


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct fragment date string with its UTC timestamp, if it can be parsed."""
    return parse_distinct_dates(Archive(spark, folder).replies("date"))


def main_headings(page: str) -> list[str]:
    """Example parser that returns the contents of ``<h1>`` elements. Raises ``ValueError`` on truncated pages."""
    if not re.search("(?ai)</html>", page):
        raise ValueError("the page is cut off")
    return re.findall("(?ais)<h1>(.*?)</h1>", page)


def plug_in_parser(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    parser: Parser = main_headings,
) -> DataFrame:
    """Apply a custom HTML parser to each page, write the texts to ``parsed_pages`` and report the failure count."""
    output = output or new_scratch_path(spark, "parsed")
    parsed_df = apply_parser(Archive(spark, folder).pages(), parser)
    observed = ObservedCounts(
        parsed_df, pages="count(*)", failed="count_if(NOT parsed)"
    )
    result_df = write_table(observed.rows, output, "parsed_pages")
    write_report(spark, table_path(output, "parsed_pages"), observed.counts())
    return result_df
