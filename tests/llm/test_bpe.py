"""Test BPE encoding and decoding against the tokenizers library."""

import os
import random
import string
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pagefold.llm.bpe import Tokenizer, decode, encode
from pagefold.llm.queries import TOKENIZER_FILE, token_round_trip
from tests.llm.support import to_multiset, make_df, generate_text, read_table_rows

EDGE_CASE_STRINGS = [
    *"aeltsS'  \n\t.,!1²İΣßẞḰ̸=  \x1c\x00😀가각",
    "<|endoftext|>",
    "'ll",
    "</w>",
]


def load(path):
    return Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(str(path))


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def pair(request):
    return load(f"{os.environ['TOKENIZER_DIR']}/{request.param}")


def assert_same_ids(pair, texts):
    packed_ids = pair[0].encode_batch(pa.array(texts, pa.string()))
    actual_ids = [np.frombuffer(ids, "<u4").tolist() for ids in packed_ids.to_pylist()]
    for text, ids, expected in zip(
        texts,
        actual_ids,
        pair[1].encode_batch(texts, add_special_tokens=False),
        strict=True,
    ):
        assert ids == expected.ids, text[:80]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3), max_size=25
        ).map("".join),
        max_size=12,
    )
)
def test_matches_reference_on_arbitrary_text(pair, texts):
    assert_same_ids(pair, texts)


def test_matches_reference_on_common_unicode_scripts(pair):
    assert_same_ids(
        pair,
        [
            f"a{character}{character}. {character}1"
            for character in map(chr, range(0x3400))
        ],
    )


def test_matches_reference_on_repeats_and_long_words(pair):
    letters = "".join(random.Random(0).choices(string.ascii_lowercase, k=20_000))
    repeats = [
        unit * n
        for unit in ("a", "!", "ha", ".", "o", "😂")
        for n in (*range(1, 40), 255, 256, 257, 1001)
    ]
    assert_same_ids(pair, [letters, letters[:256], *repeats])


def test_does_not_emit_tokens_unreachable_by_merges(tmp_path):
    merges = [
        ("b", "c"),
        ("a", "b"),
        ("ab", "c"),
        ("a", "a"),
        ("abc", "a"),
        ("a", "aa"),
        ("aa", "aa"),
    ]
    tokens = [
        *sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet()),
        *map("".join, merges),
    ]
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    tokenizer.save(str(tmp_path / "made_up.json"))
    assert_same_ids(
        load(tmp_path / "made_up.json"),
        ["".join(w) for n in range(8) for w in product("abc", repeat=n)],
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.from_file(tmp_path / "other.json")


def test_round_trip_handles_edge_case_rows(spark, pair):
    rows = [
        (1, None),
        (2, ""),
        (None, "It's <|endoftext|> 12 É😀"),
        (3, "same"),
        (3, "same"),
        (4, generate_text(1, 60_000)),
    ]
    tokenizer, reference = pair
    round_trip = decode(encode("text", tokenizer), tokenizer)
    expected = [
        (
            doc_id,
            reference.decode(
                reference.encode(text or "").ids, skip_special_tokens=False
            ),
        )
        for doc_id, text in rows
    ]
    assert to_multiset(
        make_df(spark, rows).select("doc_id", round_trip)
    ) == to_multiset(expected)
    assert make_df(spark, []).select(round_trip).collect() == []


def test_round_trip_query_matches_reference(spark, sample_archive):
    reference = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )

    def build_expected_row(row):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        buffers = (
            np.array(ids, "<u4"),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *(sha256(buffer).hexdigest() for buffer in buffers),
        )

    assert to_multiset(token_round_trip(spark, sample_archive)) == to_multiset(
        map(build_expected_row, read_table_rows(sample_archive, "documents"))
    )
