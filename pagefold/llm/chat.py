"""Format conversations as training text with a loss mask, using only built-in Spark expressions.

The chat template is ``<s>`` followed by one of these for each turn::

    [SYSTEM]text[/SYSTEM]    [INST]user text[/INST]    assistant text</s>    [ROLE]other role[TEXT]text[/ROLE]

Control strings inside a text or role are escaped by inserting a backslash after their first character, even if
already escaped. This prevents a text from closing its turn or injecting another, and keeps escaping reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from pagefold.functions.binding import let
from pagefold.llm.reply_trees import (
    SMALL_TREE_THRESHOLD,
    ReplyTrees,
    select_partitioned_paths,
)

BOS_TOKEN = "<s>"
TRAINED_ROLE = "assistant"
# Opening and closing delimiters for each role.
ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("", "</s>"),
}
# For any other role, the role name goes between the first two delimiters.
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(
        delimiter
        for pair in ROLE_DELIMITERS.values()
        for delimiter in pair
        if delimiter
    ),
    *CUSTOM_ROLE_DELIMITERS,
)

_CONTROL_SUFFIX_LOOKAHEAD = (
    r"(?=\\*+(?:" + "|".join(re.escape(token[1:]) for token in CONTROL_STRINGS) + "))"
)
_TURN = (
    "(?s).*?(?:"
    + "|".join(
        re.escape(delimiters[-1])
        for delimiters in (*ROLE_DELIMITERS.values(), CUSTOM_ROLE_DELIMITERS)
    )
    + ")"
)


def format_conversations(
    messages: DataFrame | ReplyTrees,
    paths_per_tree: int | None = 1,
    small_tree: int = SMALL_TREE_THRESHOLD,
) -> DataFrame:
    """Return one row per selected reply tree path: ``conv_id``, ``branch``, ``score``, ``text`` and ``loss_spans``.

    See ``reply_trees.select_best_paths`` for the ``messages`` schema and path selection. Null texts and roles are treated
    as empty. ``loss_spans`` holds the ``start`` and ``end`` UTF-8 byte offsets of each assistant message in ``text``.

    Trees can be any size because turns are aggregated per path. Each path becomes one row, so a path that
    exceeds Spark's 2 GB row limit raises an error.
    """
    role = coalesce("role", lit(""))
    path_keys = ["conv_id", "lane", "branch"]
    prefix = concat(
        lit(CUSTOM_ROLE_DELIMITERS[0]), escape(role), lit(CUSTOM_ROLE_DELIMITERS[1])
    )
    suffix = lit(CUSTOM_ROLE_DELIMITERS[2])
    for name, (opening, closing) in ROLE_DELIMITERS.items():
        prefix = when(role == name, opening).otherwise(prefix)
        suffix = when(role == name, closing).otherwise(suffix)
    formatted_turn = concat(prefix, escape(coalesce("text", lit(""))), suffix)
    path_messages = select_partitioned_paths(messages, paths_per_tree, small_tree)
    turns = path_messages.select(
        *path_keys, "score", "position", "role", formatted_turn.alias("turn")
    )

    cumulative_window = (
        Window.partitionBy(path_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = turns.withColumn(
        "end", len(BOS_TOKEN) + F.sum(octet_length("turn")).over(cumulative_window)
    )
    span = expr(
        f"struct(end - octet_length(turn) AS start, end - {len(ROLE_DELIMITERS[TRAINED_ROLE][1])} AS end)"
    )
    turn_struct = struct(
        "position", "turn", when(role == TRAINED_ROLE, span).alias("span")
    )
    conversations = turns.groupBy(*path_keys, "score").agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )
    text = concat(lit(BOS_TOKEN), array_join("turns.turn", ""))
    loss_spans = array_compact("turns.span")
    return conversations.select(
        "conv_id", "branch", "score", text.alias("text"), loss_spans.alias("loss_spans")
    )


def escape(text: Column) -> Column:
    """Escape every control string in the text."""
    return regexp_replace(text, rf"([<\[]){_CONTROL_SUFFIX_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return regexp_replace(text, rf"([<\[])\\{_CONTROL_SUFFIX_LOOKAHEAD}", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        def extract_between(opening: str, closing: str) -> Column:
            inner = substring_index(turn, opening, -1) if opening else turn
            return unescape(substring_index(inner, closing, 1))

        parsed = struct(
            extract_between(*CUSTOM_ROLE_DELIMITERS[:2]).alias("role"),
            extract_between(*CUSTOM_ROLE_DELIMITERS[1:]).alias("text"),
        )
        for name, delimiters in ROLE_DELIMITERS.items():
            standard_turn = struct(
                lit(name).alias("role"), extract_between(*delimiters).alias("text")
            )
            parsed = when(turn.endswith(delimiters[1]), standard_turn).otherwise(parsed)
        return parsed

    return transform(
        regexp_extract_all(substr(formatted, lit(len(BOS_TOKEN) + 1)), lit(_TURN), 0),
        parse_turn,
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""

    def extract_spans(data: Column) -> Column:
        byte_slices = transform(
            loss_spans,
            lambda span: data.substr(span["start"] + 1, span["end"] - span["start"]),
        )
        return transform(
            byte_slices, lambda byte_slice: unescape(byte_slice.cast("string"))
        )

    return let(formatted.cast("binary"), extract_spans)
