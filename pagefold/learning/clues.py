"""Feature extraction for the page and fragment classifiers.

Features are structural rather than lexical, so the models generalize to other sites and languages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from pagefold.functions.binding import let
from pagefold.functions.html import extract_opening_tags

_TAG_OR_ROLE = r'<[a-z][a-z0-9]*|\s(?:class|rel|name|property|type)="[^">]*"'

_FRAGMENT_FEATURES = {
    "place": "least(frag_index, 8)",
    "offset": "int(2 * log2(1 + greatest(frag_offset, 0D)))",
    "length": "int(2 * log2(1 + length(frag_text)))",
    "ratio": "int(10 * least(greatest(frag_ratio, 0), 1))",
    "marks": "concat_ws(' ', size(frag_author) > 0, size(frag_date) > 0, size(frag_node_id) > 0)",
    "links": "concat_ws(' ', least(size(frag_href), 5), exists(frag_href, href -> contains(href, '//')))",
    "ending": r"regexp_replace(right(frag_text, 1), r'[\p{L}\p{N}]', 'a')",
}


def extract_page_features(html: Column) -> Column:
    """Extract distinct 1- to 3-grams of the page's tag names and semantic attributes (``class``, ``rel``, ...)."""

    def build_ngrams(tokens: Column) -> Column:
        ngrams_by_position = transform(
            tokens,
            lambda _, i: array(
                *(
                    array_join(F.slice(tokens, i + 1, length), "")
                    for length in (1, 2, 3)
                )
            ),
        )
        return array_distinct(flatten(ngrams_by_position))

    return let(
        regexp_extract_all(lower(extract_opening_tags(html)), lit(_TAG_OR_ROLE), 0),
        build_ngrams,
    )


def extract_fragment_features() -> Column:
    """Extract bucketed fragment features, both alone and crossed with tag names. The fragment type is excluded."""
    base_features = [
        f"concat_ws('=', '{name}', {expr})" for name, expr in _FRAGMENT_FEATURES.items()
    ]
    crossed_features = [
        f"concat_ws('/', frag_node, {feature})" for feature in base_features
    ]
    return F.expr(f"array({', '.join(base_features + crossed_features)})")
