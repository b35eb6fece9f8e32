"""Segment pages into complete posts and articles using their element tree.

Splitting on block tags puts a post's author and date in one fragment and its text in another. This
module regroups those pieces using the element tree, which is reconstructed from running counts
over each page's tags. A *segment* is the largest of:

* a navigation or footer element;
* a *post*: the smallest container around a signature (an author or a date) that also has other visible
  text, provided it contains neither a second author nor the page's main heading;
* a single piece.

All windows and aggregations are partitioned by page, so no shuffle is needed beyond the one that built the pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
)

from pagefold.functions import html

# Elements that are reliably closed or reopened, and can therefore delimit a segment.
CONTAINERS = ("div", "article", "section", "li", "tr", "table", "nav", "footer")

_CUMULATIVE_WINDOW = "ORDER BY place ROWS UNBOUNDED PRECEDING"
# Predicates for the per-container counts, keyed by output column.
_COUNT_CONDITIONS = {
    "texts": "text != '' AND NOT is_signature",
    "authors": "has_author",
    "headings": "tag = 'h1'",
}

_SEGMENT_TYPE_SQL = """
    CASE WHEN element_tag = 'nav' THEN 'menu'
         WHEN element_tag = 'footer' THEN 'footer'
         WHEN element_tag IS NOT NULL THEN 'post'
         WHEN first_tag RLIKE '^h[1-6]' THEN 'title'
         WHEN size(frag_author) > 0 THEN 'byline'
         WHEN first_tag = 'li' AND size(frag_href) > 0 THEN 'teaser'
         ELSE 'body'
    END"""


def segment_pages(pages: DataFrame) -> DataFrame:
    """Return one row per segment, using the fragment schema. Each visible text belongs to exactly one segment."""
    pieces = _with_segment(_with_container(_pieces_with_depth(pages)))
    grouped = pieces.groupBy("content", "frag_offset", "element_tag").agg(
        expr("sort_array(collect_list(struct(place, tag, markup, text))) AS pieces")
    )
    segments = grouped.selectExpr(
        "* EXCEPT (pieces)",
        "pieces[0].tag AS first_tag",
        "array_join(pieces.markup, '</p>') AS markup",
        "array_join(array_remove(pieces.text, ''), ' ') AS frag_text",
    ).filter("frag_text != ''")
    enriched = segments.withColumn(
        "tags", html.extract_opening_tags(col("markup"))
    ).withColumns(html.extract_markup_fields(col("markup"), col("tags")))
    return enriched.selectExpr(
        "content",
        "row_number() OVER (PARTITION BY content ORDER BY frag_offset) - 1 AS frag_index",
        f"array_compact(array({_SEGMENT_TYPE_SQL}, IF(size(frag_href) > 0, 'link', NULL))) AS frag_type",
        "frag_author",
        "frag_href",
        "frag_node",
        "frag_node_id",
        "frag_date",
        "length(frag_text) / length(markup) AS frag_ratio",
        "frag_offset",
        "frag_text",
    )


def collect_segments(pages: DataFrame) -> DataFrame:
    """Collect each page's segments into a ``segments`` array. Pages without segments are omitted."""
    segments = segment_pages(pages)
    return segments.groupBy("content").agg(
        collect_list(struct(*segments.columns[1:])).alias("segments")
    )


def _pieces_with_depth(pages: DataFrame) -> DataFrame:
    """Split pages into pieces, each with its preceding block tag and container nesting depth."""
    visible = col("visible")
    tags = array_prepend(
        regexp_extract_all(
            html.truncate_after_last_tag(visible), lit(html.BLOCK_TAG), 1
        ),
        "",
    )
    tagged = arrays_zip(
        tags.alias("tag"), html.split_on_block_tags(visible).alias("markup")
    )
    depth_delta = f"CASE WHEN tag IN {CONTAINERS} THEN 1 WHEN substring(tag, 2) IN {CONTAINERS} THEN -1 ELSE 0 END"
    pieces = (
        pages.withColumn("visible", html.strip_hidden_markup(col("html")))
        .select("content", posexplode(tagged).alias("place", "piece"))
        .selectExpr("content", "place", "lower(piece.tag) AS tag", "piece.markup")
        .withColumn("step", expr(depth_delta))
        .filter("step != 0 OR markup != ''")
    )
    return (
        pieces.withColumn("text", html.extract_visible_text(col("markup")))
        .selectExpr(
            "*",
            f"sum(step) OVER (PARTITION BY content {_CUMULATIVE_WINDOW}) AS depth",
            r"""markup RLIKE r'\s(?i:rel)="author"' AS has_author""",
            r"""markup RLIKE r'\s(?:(?i:rel)="author"|(?i:datetime)=")' AS is_signature""",
        )
        .filter("step != 0 OR text != '' OR is_signature")
    )


def _with_container(pieces: DataFrame) -> DataFrame:
    """Add each container's ``end`` position and text, author and heading counts to its opening and closing tags.

    Opening and closing tags alternate at a given depth, so matching tags are adjacent. The counts are
    differences of running counts, which keeps the cost linear at any depth. An unclosed container extends
    to the end of the page.
    """
    page_window = "OVER (PARTITION BY content)"
    running_window = f"OVER (PARTITION BY content {_CUMULATIVE_WINDOW})"
    preceding_counts = ", ".join(
        f"count_if({condition}) {running_window} - int({condition}) AS {name}"
        for name, condition in _COUNT_CONDITIONS.items()
    )
    page_totals = ", ".join(
        f"count_if({condition}) {page_window} AS {name}"
        for name, condition in _COUNT_CONDITIONS.items()
    )
    depth_window = "OVER (PARTITION BY content, CASE step WHEN 1 THEN depth WHEN -1 THEN depth + 1 END ORDER BY place)"
    boundary_exprs = (
        f"struct(place, {preceding_counts}) AS here",
        f"struct({2**31 - 1} AS place, {page_totals}) AS last",
    )
    paired = pieces.selectExpr("*", *boundary_exprs).selectExpr(
        *pieces.columns,
        f"CASE step WHEN 1 THEN here WHEN -1 THEN lag(here) {depth_window} END AS opening",
        f"IF(step = 1, coalesce(lead(here) {depth_window}, last), here) AS closing",
    )
    container_counts = (
        f"closing.{name} - opening.{name} AS {name}" for name in _COUNT_CONDITIONS
    )
    return paired.selectExpr(*pieces.columns, "closing.place AS end", *container_counts)


def _with_segment(pieces: DataFrame) -> DataFrame:
    """Assign each piece to a segment, adding the segment's start position and root element tag."""
    running_window = f"OVER (PARTITION BY content {_CUMULATIVE_WINDOW})"
    # A piece's innermost container with text is the one most recently opened at the same ``text_depth``.
    innermost_container = f"last(IF(step = 1 AND texts > 0, place, NULL), true) OVER (PARTITION BY content, text_depth {_CUMULATIVE_WINDOW})"
    has_signature = "bool_or(is_signature) OVER (PARTITION BY content, holder)"
    is_post = f"texts > 0 AND authors <= 1 AND headings = 0 AND {has_signature}"
    # Among the segments opened so far, the outermost has the latest end, with ties broken by earliest start.
    outermost_segment = f"min(IF(opens_segment, struct(-end AS rank, place, end, tag), NULL)) {running_window}"
    return (
        pieces.withColumn(
            "text_depth", expr(f"sum(IF(texts > 0, step, 0)) {running_window}")
        )
        .withColumn("holder", expr(innermost_container))
        .withColumn(
            "opens_segment",
            expr(f"step = 1 AND (tag IN ('nav', 'footer') OR {is_post})"),
        )
        .withColumn("segment", expr(outermost_segment))
        .withColumn("segment", expr("IF(place < segment.end, segment, NULL)"))
        .filter("step = 1 OR text != '' OR is_signature")
        .selectExpr(
            "*",
            "bigint(coalesce(segment.place, place)) AS frag_offset",
            "segment.tag AS element_tag",
        )
    )
