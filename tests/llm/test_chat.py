"""Test chat formatting and reply tree selection. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from pagefold.llm.chat import (
    CONTROL_STRINGS,
    escape,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from pagefold.llm.reply_trees import build_reply_chains, select_best_paths
from tests.llm.support import to_multiset, make_df
from tests.support import physical_plan, shuffled_bytes

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_paths(messages, paths_per_tree):
    for conv_id in {message[0] for message in messages}:
        tree = {message[1]: message for message in messages if message[0] == conv_id}
        paths = [
            [tree[leaf]]
            for leaf in tree.keys() - {message[2] for message in tree.values()}
        ]
        for path in paths:
            while path[0][2] in tree:
                path.insert(0, tree[path[0][2]])
        ranked_paths = sorted(
            (-sum(m[5] for m in path) / len(path), -len(path), path[-1][1], path)
            for path in paths
        )
        for branch, (neg_score, _, _, path) in enumerate(
            ranked_paths[:paths_per_tree], 1
        ):
            yield from (
                (conv_id, branch, -neg_score, turn, *message[3:5])
                for turn, message in enumerate(path, 1)
            )


def decode_conversations(formatted):
    text = col("text")
    rows = formatted.select(
        "conv_id", parse_turns(text), extract_loss_texts(text, col("loss_spans"))
    ).collect()
    return {
        conv_id: (list(map(tuple, turns)), loss_texts)
        for conv_id, turns, loss_texts in rows
    }


@pytest.mark.parametrize("count, small_tree", [(2, 1024), (None, 1024), (None, 10)])
def test_selects_best_paths_in_random_trees(spark, count, small_tree):
    rng, messages = random.Random(0), []
    for conv_id, max_parent_distance in [(1, 1), (2, 3), (3, 50), (None, 4)]:
        for n in range(37):
            parent_id = (
                rng.randrange(max(n - max_parent_distance, 0), n)
                if n
                else rng.choice([None, 999])
            )
            messages.append(
                (
                    conv_id,
                    n,
                    parent_id,
                    rng.choice(["user", "assistant"]),
                    f"m{n}",
                    float(rng.randint(0, 2)),
                )
            )
    actual = select_best_paths(
        spark.createDataFrame(messages, MESSAGES_SCHEMA), count, small_tree
    )
    assert to_multiset(actual) == to_multiset(expected_paths(messages, count))


def test_small_tree_optimization_preserves_results_and_shuffles_text_once(spark):
    sizes = {1: 1, 2: 2, 3: 4, None: 4}
    turns = {
        n: [("user", f"{n} says {turn % 3}. " * 10_000) for turn in range(size)]
        for n, size in sizes.items()
    }
    rows = [
        (n, turn, *message)
        for n, conv_turns in turns.items()
        for turn, message in enumerate(conv_turns)
    ]
    chains = build_reply_chains(make_df(spark, rows, TURNS_SCHEMA))
    all_small = format_conversations(chains)
    mixed = format_conversations(chains, small_tree=2)
    assert (
        decode_conversations(all_small)
        == decode_conversations(mixed)
        == {n: (conv_turns, []) for n, conv_turns in turns.items()}
    )
    all_small.collect()
    assert 1 < shuffled_bytes(all_small) / sum(len(row[-1]) for row in rows) < 1.1


def test_applies_chat_template_and_handles_malformed_trees(spark):
    messages = [
        (1, 1, None, "system", "Be brief.", None),
        (1, 2, 1, "user", "Ça va?", float("nan")),
        (1, 3, 2, "assistant", "No.", 1.0),
        (1, 4, 2, "assistant", "Oui.", 3.0),
        (1, 4, 2, "assistant", "Oui.", 3.0),
        (1, 4, 1, "assistant", "A worse row with that id.", 2.0),
        (1, None, 4, "user", "No id.", 9.0),
        *(
            (2, n, parent_id, "user", "In or below a cycle.", 9.0)
            for n, parent_id in [(1, 2), (2, 1), (3, 2), (4, 4)]
        ),
    ]
    formatted = format_conversations(spark.createDataFrame(messages, MESSAGES_SCHEMA))
    assert formatted.collect() == [
        (
            1,
            1,
            1.0,
            "<s>[SYSTEM]Be brief.[/SYSTEM][INST]Ça va?[/INST]Oui.</s>",
            [(49, 53)],
        )
    ]
    assert not any(
        node in physical_plan(formatted) for node in ("Python", "Arrow", "Pandas")
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        *(marker[1:] for marker in CONTROL_STRINGS),
        *"<<[[\\\\\\\n $é😀",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(600)
    ]
    rows = [
        (n // 6, n, rng.choice(["user", "assistant", "system", fuzz_texts[-n]]), text)
        for n, text in enumerate(fuzz_texts)
    ]
    turns = {n: [row[2:] for row in rows if row[0] == n] for n in range(100)}
    expected = {
        n: (conv_turns, [text for role, text in conv_turns if role == "assistant"])
        for n, conv_turns in turns.items()
    }
    assert (
        decode_conversations(
            format_conversations(build_reply_chains(make_df(spark, rows, TURNS_SCHEMA)))
        )
        == expected
    )
    escaped = make_df(spark, rows, TURNS_SCHEMA).select(escape(col("text"))).collect()
    assert not any(marker in text for (text,) in escaped for marker in CONTROL_STRINGS)


def test_handles_edge_case_turns(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        *[(1, 5, "user", "a")] * 2,
        (1, 2, None, None),
    ]
    actual = decode_conversations(
        format_conversations(
            build_reply_chains(
                make_df(spark, [*rows, (None, 0, "assistant", long_text)], TURNS_SCHEMA)
            )
        )
    )
    assert actual[1] == (
        [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        [],
    )
    assert actual[None] == ([("assistant", long_text)], [long_text])
    assert (
        format_conversations(
            build_reply_chains(make_df(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )


def test_ranks_and_formats_all_branches_of_large_tree(spark):
    size = 40_000
    tree_columns = (
        "1L AS conv_id",
        "id AS message_id",
        "IF(id > 0, 0L, NULL) AS parent_id",
        "double(id) AS score",
    )
    message_columns = "IF(id > 0, 'assistant', 'user') AS role", "string(id) AS text"
    formatted = format_conversations(
        spark.range(size).selectExpr(*tree_columns, *message_columns),
        paths_per_tree=None,
    )
    expected = [
        (branch, f"<s>[INST]0[/INST]{size - branch}</s>") for branch in range(1, size)
    ]
    assert sorted(formatted.select("branch", "text").collect()) == expected
