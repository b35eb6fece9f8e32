"""Extract pages, their headers and their fragments from raw content records.

A *page* is the best stored copy of a content id: the longest nonempty payload of kind ``data``.
Ties are broken by taking the smallest payload in byte order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, posexplode, struct, transform

from pagefold.functions import html
from pagefold.functions.binding import let

PAGE_SCHEMA = (
    "content string, n_copies bigint, n_bytes bigint, valid_utf8 boolean, html string"
)
IS_BODY = "kind = 'data' AND octet_length(payload) > 0"

# Ids with tied copies are hashed into this many buckets for lookup, which bounds the broadcast size.
_TIEBREAK_RANGE = 2**22


def copy_rank(payload_column: str) -> Column:
    """Return a sort key that ranks the best copy first: by descending length, then by byte order."""
    return expr(
        f"named_struct('shortness', -octet_length({payload_column}), 'payload', {payload_column})"
    )


def select_best_copies(data_records: DataFrame) -> DataFrame:
    """Deduplicate to one row per page, with ``content``, ``n_copies`` and the ``payload`` bytes."""
    return (
        data_records.filter(IS_BODY)
        .groupBy(expr("record_id AS content"))
        .agg(
            expr("count(*) AS n_copies"),
            F.min(copy_rank("payload"))["payload"].alias("payload"),
        )
    )


def decode(bodies: DataFrame) -> DataFrame:
    """Replace ``payload`` with its size and decoded text. Invalid UTF-8 becomes U+FFFD instead of raising."""
    return bodies.selectExpr(
        "* EXCEPT (payload)",
        "bigint(octet_length(payload)) AS n_bytes",
        "is_valid_utf8(string(payload)) AS valid_utf8",
        "make_valid_utf8(string(payload)) AS html",
    )


def pages(data_records: DataFrame) -> DataFrame:
    """Return one decoded page per content id."""
    return decode(select_best_copies(data_records))


def page_sizes(data_records: DataFrame) -> DataFrame:
    """Return ``content`` and ``n_bytes`` for every page, without shuffling payloads."""
    return (
        data_records.filter(IS_BODY)
        .groupBy(expr("record_id AS content"))
        .agg(expr("bigint(max(octet_length(payload))) AS n_bytes"))
    )


def page_facts(data_records: DataFrame, field_exprs: Mapping[str, Column]) -> DataFrame:
    """Return ``content`` and small fields derived from each page's ``html`` column, avoiding a full payload shuffle.

    ``field_exprs`` are evaluated on each copy during the scan. The byte-order tie-break is needed only when
    the longest copies of an id yield different values, so payloads are fetched again only for those ids.
    """
    copies = data_records.filter(f"{IS_BODY} AND record_id IS NOT NULL")
    facts_struct = struct(
        *(value.alias(name) for name, value in field_exprs.items())
    ).alias("facts")
    longest = (
        decode(copies)
        .select(expr("record_id AS content"), "n_bytes", facts_struct)
        .groupBy("content")
        .agg(
            expr("min(struct(-n_bytes, facts)).facts AS least"),
            expr("max(struct(n_bytes, facts)).facts AS most"),
        )
    )
    tied_buckets = (
        longest.filter("least != most")
        .selectExpr(f"hash(content) & {_TIEBREAK_RANGE - 1} AS slot")
        .distinct()
    )
    candidates = copies.join(
        broadcast(tied_buckets),
        expr(f"(hash(record_id) & {_TIEBREAK_RANGE - 1}) = slot"),
        "left_semi",
    )
    resolved = longest.join(
        pages(candidates).select("content", facts_struct).hint("merge"),
        "content",
        "left",
    )
    # Always true; blocks predicate pushdown. A filter pushed into only one use of ``longest`` would duplicate the scan.
    resolved = resolved.filter("spark_partition_id() >= 0")
    return resolved.selectExpr(
        "content", "IF(least = most, least, facts) AS facts"
    ).select("content", "facts.*")


def explode_html_fragments(pages: DataFrame) -> DataFrame:
    """Return one row per fragment of each page. Unselected columns are pruned and never computed."""
    piece = col("piece")
    pieces = pages.select(
        "content",
        posexplode(html.extract_text_fragments(col("html"))).alias(
            "frag_index", "piece"
        ),
    )
    return (
        pieces.withColumn("tags", html.extract_opening_tags(piece["markup"]))
        .withColumns(
            html.extract_text_fields(piece)
            | html.extract_markup_fields(piece["markup"], col("tags"))
        )
        .drop("piece", "tags")
    )


def html_fragment_list(page_html: Column) -> Column:
    """Return a page's fragments as an array, so that the page can be joined before it is exploded."""

    def build_fragment(piece: Column, index: Column) -> Column:
        def build_struct(tags: Column) -> Column:
            fields = (
                {"frag_index": index}
                | html.extract_text_fields(piece)
                | html.extract_markup_fields(piece["markup"], tags)
            )
            return struct(*(value.alias(name) for name, value in fields.items()))

        return let(html.extract_opening_tags(piece["markup"]), build_struct)

    return transform(html.extract_text_fragments(page_html), build_fragment)
