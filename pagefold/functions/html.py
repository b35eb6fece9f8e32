"""Extract header metadata and text fragments from archived HTML using JVM-side regular expressions.

Archived markup is often malformed, so nothing here requires a well-formed DOM. A page is split on
block tags into *segments*, and a segment with visible text is a *fragment*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    concat,
    element_at,
    expr,
    left,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from pagefold.functions.binding import let
from pagefold.functions.dates import normalize_date, parse_timestamps

# Tags that delimit text segments.
BLOCK_TAGS = "p div h[1-6] li ul ol article section nav footer header body html br table tr td".split()

# Entities to unescape, in order. The ampersand comes last to prevent double unescaping.
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&"))

BLOCK_TAG = rf"(?i)<(/?+(?:{'|'.join(BLOCK_TAGS)}))(?:>|/>|\s[^>]*+>)"

_TAG_NAME = r"<([A-Za-z][A-Za-z0-9]*+)[^>]*+>"
_HIDDEN_TAGS = ("head", "script", "style")
_INVISIBLE = (
    rf"(?is)<(?:!--.*?-->|({'|'.join(_HIDDEN_TAGS)})(?:\s[^>]*+)?>.*?</\1\s*+>)"
)
# Maps each hidden element's opening pattern to one that matches up to the last position where it can open and close.
_LAST_CLOSING_PATTERNS = {"!--": ".*-->"} | {
    rf"{tag}[\s>]": rf".*>(?=[^>]*?</{tag}\s*+>)" for tag in _HIDDEN_TAGS
}
# Each unclosed tag costs one scan of the page. For short pages or few opening tags, that is cheaper than masking.
_SHORT_PAGE, _FEW_OPENERS = 4096, 16
_TITLE = r"(?is)<title(?=[\s>])[^>]*+(?:>(.*?)</title\s*+>)?"
_AUTHOR = r'<[A-Za-z](?:(?>[^>]*?\s(?i:rel)="author")[^>]*+>([^<]*)|[^>]*+)'
# These patterns consume trailing text with no '>' in one match; retrying at each '<' would take quadratic time.
_OPENING_TAG = r"<(?=[A-Za-z])(?:([^>]*+>)|[^>]*+)"
_META_TAG = r"<(?i:meta)\s[^>]*>?"
_TAG_OR_UNCLOSED_TAIL = r"<[^>]*+>|(<[^>]*+)"


def unescape(text: Column) -> Column:
    """Unescape the four basic HTML entities, leaving all others unchanged."""
    for entity, character in ENTITIES:
        text = replace(text, lit(entity), lit(character))
    return text


def clean_text(text: Column) -> Column:
    """Collapse and trim whitespace, then unescape entities."""
    return unescape(trim(regexp_replace(text, r"[ \t\r\n]+", " ")))


def page_title(html: Column) -> Column:
    """Return the text of the first title element, or null if it is missing, unclosed or blank."""
    return _empty_to_null(clean_text(regexp_extract(html, _TITLE, 1)))


def extract_header_fields(html: Column) -> dict[str, Column]:
    """Extract a page's title, description, publisher and publication timestamp, keyed by column name."""
    return {
        "page_title": page_title(html),
        "page_description": _extract_meta_content(html, "name", "description"),
        "page_publisher": _extract_meta_content(html, "name", "publisher"),
        "page_published_date": extract_published_date(html),
    }


def extract_published_date(html: Column) -> Column:
    """Return the page's declared publication timestamp, or null if it is missing or invalid."""
    return normalize_date(
        _extract_meta_content(html, "property", "article:published_time")
    )


def strip_hidden_markup(html: Column) -> Column:
    """Remove comments and head, script and style elements, leaving unclosed ones in place.

    The last closing delimiter of each type is located once. Opening tags after it are temporarily masked
    so that the regex skips them and runs in linear time.
    """
    null_char = "\0"
    escaped_null = "\0\1"
    mask = "\0\2"
    masked = replace(html, lit(null_char), lit(escaped_null))
    for open_pattern, close_pattern in _LAST_CLOSING_PATTERNS.items():
        masked = regexp_replace(
            masked,
            rf"(?is)\G(?:\A{close_pattern})?+.*?<(?={open_pattern})",
            f"$0{mask}",
        )
    unmasked = replace(
        regexp_replace(masked, f"{_INVISIBLE}|{mask}", ""),
        lit(escaped_null),
        lit(null_char),
    )
    n_opening_tags = regexp_count(
        html, lit(f"(?i)<(?:{'|'.join(_LAST_CLOSING_PATTERNS)})")
    )
    use_fast_path = (octet_length(html) <= _SHORT_PAGE) | (
        n_opening_tags <= _FEW_OPENERS
    )
    return when(use_fast_path, regexp_replace(html, _INVISIBLE, "")).otherwise(unmasked)


def truncate_after_last_tag(markup: Column) -> Column:
    """Drop the text after the last ``>``. It has no complete tags, and matching at each ``<`` would be quadratic."""
    return left(markup, length(markup) - length(substring_index(markup, ">", -1)))


def split_on_block_tags(visible_markup: Column) -> Column:
    """Split markup into segments on block tags, discarding the tags themselves."""

    def split_markup(markup: Column) -> Column:
        tail = substring_index(markup, ">", -1)

        def append_tail(parts: Column) -> Column:
            return array_append(
                F.slice(parts, 1, size(parts) - 1), concat(element_at(parts, -1), tail)
            )

        segments_with_tail = let(
            split(truncate_after_last_tag(markup), BLOCK_TAG), append_tail
        )
        return when(tail.contains("<"), segments_with_tail).otherwise(
            split(markup, BLOCK_TAG)
        )

    return let(visible_markup, split_markup)


def extract_visible_text(segment: Column) -> Column:
    """Extract the visible text from a markup segment."""
    return clean_text(regexp_replace(segment, _TAG_OR_UNCLOSED_TAIL, "$1"))


def extract_text_fragments(html: Column) -> Column:
    """Return segments with visible text as ``(offset, markup, text)`` structs. Offsets also count empty segments."""

    def build_segment(markup: Column, offset: Column) -> Column:
        text = when(markup != "", extract_visible_text(markup))
        return struct(
            offset.cast("long").alias("offset"),
            markup.alias("markup"),
            text.alias("text"),
        )

    segments = transform(split_on_block_tags(strip_hidden_markup(html)), build_segment)
    return F.filter(segments, lambda segment: segment["text"] != "")


def extract_opening_tags(markup: Column) -> Column:
    """Extract and concatenate the opening tags so that text content cannot be mistaken for an attribute."""
    return concat(
        lit("<"), array_join(regexp_extract_all(markup, lit(_OPENING_TAG), 1), "<")
    )


def extract_markup_fields(markup: Column, tags: Column) -> dict[str, Column]:
    """Extract the type, authors, dates, links, tag names and IDs, given ``tags`` from ``extract_opening_tags``."""
    links = _extract_attribute_values(tags, "href")
    authors = transform(
        array_remove(regexp_extract_all(markup, lit(_AUTHOR), 1), ""), clean_text
    )
    return {
        "frag_type": when(size(links) > 0, expr("array('text', 'link')")).otherwise(
            expr("array('text')")
        ),
        "frag_author": array_remove(authors, ""),
        "frag_date": parse_timestamps(_extract_attribute_values(tags, "datetime")),
        "frag_href": transform(links, unescape),
        "frag_node": transform(regexp_extract_all(tags, lit(_TAG_NAME), 1), lower),
        "frag_node_id": _extract_attribute_values(tags, "id"),
    }


def extract_text_fields(fragment: Column) -> dict[str, Column]:
    """Return the offset, text and text-to-markup ratio of one fragment from ``extract_text_fragments``."""
    return {
        "frag_offset": fragment["offset"],
        "frag_text": fragment["text"],
        "frag_ratio": length(fragment["text"]) / length(fragment["markup"]),
    }


def extract_fragment_date_strings(html: Column) -> Column:
    """Extract ``datetime`` attribute values, returning one array per fragment that may contain any."""
    segments = split_on_block_tags(strip_hidden_markup(html))
    candidates = F.filter(
        segments,
        lambda seg: seg.rlike('(?i)datetime="') & (extract_visible_text(seg) != ""),
    )
    return transform(
        candidates,
        lambda seg: _extract_attribute_values(extract_opening_tags(seg), "datetime"),
    )


def _extract_attribute_values(tags: Column, name: str) -> Column:
    return regexp_extract_all(tags, lit(rf'(?i)\s{name}="([^">]*)"'), 1)


def _extract_meta_content(html: Column, attribute: str, attribute_value: str) -> Column:
    # Use an identical expression for every meta field so that Spark scans the page only once.
    tags = array_join(regexp_extract_all(html, lit(_META_TAG), 0), "")
    tag = regexp_extract(
        tags, rf'(?i)(?:\A|>)((?>[^>]*?\s{attribute}="{attribute_value}")[^>]*+)>', 1
    )
    return _empty_to_null(
        clean_text(regexp_extract(tag, r'(?i)\scontent="([^"]*)"', 1))
    )


def _empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))
