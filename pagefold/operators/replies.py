"""Parse the segmentation service's JSON replies into typed fragments.

Only the latest reply for each content id is used. It is *valid* if it is a complete array of objects that
match the schema and all have a ``date`` array; a single malformed object invalidates the whole reply.
"""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    get,
    inline,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pagefold.functions.binding import let, with_column_once
from pagefold.functions.dates import (
    format_iso_timestamp,
    normalize_date,
    parse_timestamps,
)
from pagefold.functions.strict_json import (
    matches_schema,
    is_plain_json,
    parse_strict_json,
)

# Maps the array fields that are passed through unchanged to their output column names.
_STRING_ARRAY_COLUMNS = {
    "type": "frag_type",
    "author": "frag_author",
    "href": "frag_href",
    "node": "frag_node",
    "nodeId": "frag_node_id",
}

_ARRAY_FIELDS = (*_STRING_ARRAY_COLUMNS, "date")
_FIELD_TYPES = dict.fromkeys(_ARRAY_FIELDS, ArrayType(StringType())) | {
    "ratio": DoubleType(),
    "offset": LongType(),
    "text": StringType(),
}

FRAGMENT_COLUMNS = (
    "frag_index",
    *_STRING_ARRAY_COLUMNS.values(),
    "frag_date",
    "frag_ratio",
    "frag_offset",
    "frag_text",
)


def get_latest_replies(replies: DataFrame) -> DataFrame:
    """Return the reply with the highest ``reply_id`` for each content id."""
    return (
        replies.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(expr("max_by(reply, reply_id) AS reply"))
    )


def parse_replies(replies: DataFrame, *fields: str) -> DataFrame:
    """Replace ``reply`` with ``objects``, its parsed array of raw objects, or null if the reply is invalid.

    The whole reply is always validated. Passing only the required ``fields`` halves the parsing cost.
    """
    reply = col("reply")
    is_plain = col("is_plain")
    full_schema = _build_reply_schema(_FIELD_TYPES)
    read_schema = _build_reply_schema({"date", *fields} if fields else _FIELD_TYPES)
    classified = replies.withColumn("is_plain", is_plain_json(reply, full_schema))
    classified = classified.withColumn(
        "json", when(~is_plain, parse_strict_json(reply))
    )
    is_valid = matches_schema("json", full_schema) & _has_no_null_items()
    objects = when(is_plain, from_json(reply, read_schema)).when(
        is_valid, col("json").try_cast(read_schema)
    )
    return with_column_once(classified, "objects", objects).selectExpr(
        "* EXCEPT (reply, is_plain, json, objects)",
        "IF(forall(objects, o -> o.date IS NOT NULL), objects, NULL) AS objects",
    )


def reply_fragment_list(objects: Column) -> Column:
    """Return a reply's typed fragments in no guaranteed order, deduplicated by keeping the first occurrence."""

    def to_indexed_fragment(item: Column, index: Column) -> Column:
        fields = struct(
            item["offset"].alias("frag_offset"),
            item["text"].alias("frag_text"),
            item["ratio"].alias("frag_ratio"),
            parse_timestamps(item["date"]).alias("frag_date"),
            *(
                coalesce(item[name], array()).alias(column)
                for name, column in _STRING_ARRAY_COLUMNS.items()
            ),
        )
        return struct(fields.alias("fields"), index.alias("index"))

    def deduplicate(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry["fields"].eqNullSafe(
                get(sorted_entries, i - 1)["fields"]
            ),
        )

    # Sorting makes duplicates adjacent, earliest first, which avoids comparing all pairs.
    deduplicated = let(sort_array(transform(objects, to_indexed_fragment)), deduplicate)
    return transform(
        deduplicated,
        lambda entry: entry["fields"].withField("frag_index", entry["index"]),
    )


def reply_fragments(parsed_replies: DataFrame) -> DataFrame:
    """Explode the output of ``parse_replies`` into one row per fragment, preserving the other columns."""
    other_columns = [column for column in parsed_replies.columns if column != "objects"]
    return parsed_replies.select(
        *other_columns, inline(reply_fragment_list(col("objects")))
    ).selectExpr(*other_columns, *FRAGMENT_COLUMNS)


def extract_text_ids(parsed_replies: DataFrame) -> DataFrame:
    """Return ``texts``, the SHA-256 ids of the distinct texts, for each content id that has any."""
    text_ids_sql = "transform(array_distinct(array_compact(objects.text)), text -> sha2(text, 256)) AS texts"
    return parsed_replies.filter("exists(objects, o -> o.text IS NOT NULL)").selectExpr(
        "content", text_ids_sql
    )


def parse_distinct_dates(parsed_replies: DataFrame) -> DataFrame:
    """Return each distinct date string in the valid replies with its timestamp, or null if it cannot be parsed."""
    raw_dates = parsed_replies.selectExpr(
        "explode(flatten(objects.date)) AS raw"
    ).distinct()
    return raw_dates.withColumn("parsed", normalize_date(col("raw"))).withColumn(
        "iso", format_iso_timestamp("parsed")
    )


def _has_no_null_items() -> Column:
    """Check that no array in ``json`` contains a null. A cheap text check short-circuits for nearly every reply."""
    may_contain_null = r"contains(reply, 'null') AND reply RLIKE r'[\[,]\s*null'"
    arrays_sql = (
        f"try_cast(json AS {_build_reply_schema(_ARRAY_FIELDS).simpleString()})"
    )
    has_no_nulls = " AND ".join(
        f"array_compact(o.{name}) <=> o.{name}" for name in _ARRAY_FIELDS
    )
    return expr(
        f"NOT ({may_contain_null}) OR forall({arrays_sql}, o -> {has_no_nulls})"
    )


def _build_reply_schema(fields: Container[str]) -> ArrayType:
    return ArrayType(
        StructType(
            [
                StructField(name, dtype)
                for name, dtype in _FIELD_TYPES.items()
                if name in fields
            ]
        )
    )
