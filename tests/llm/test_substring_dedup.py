import os
import random
import re
from hashlib import sha256
from itertools import compress, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagefold.llm.queries import repeated_passages
from pagefold.llm.substring_dedup import remove_repeated_passages
from pagefold.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.support import to_multiset, make_df, generate_text, read_table_rows


def expected(rows, min_length):
    seen = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                keep_mask[start : start + min_length] = bytes(min_length)
            seen.add(data[start : start + min_length])
        yield doc_id, len(data), tuple(
            match.span() for match in re.finditer(b"\0+", keep_mask)
        ), bytes(compress(data, keep_mask))


def run_substring_dedup(spark, rows, min_length, **options):
    result = remove_repeated_passages(
        make_df(spark, rows), min_length, **options
    ).collect()
    return to_multiset(
        (doc_id, size, tuple(map(tuple, removed_spans)), bytes(kept_bytes))
        for doc_id, size, removed_spans, kept_bytes in result
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"ab", b"aab", b"\xff"]), max_size=40),
    st.integers(1, 4),
)
def test_suffix_and_lcp_arrays_match_naive_sort(fragments, repeats):
    text = b"".join(fragments) * repeats
    suffix_order = sorted(range(len(text)), key=lambda start: text[start:])
    data = np.frombuffer(text, np.uint8)
    assert suffix_array(data).tolist() == suffix_order
    expected_lcp = [0] + [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise(suffix_order)
    ]
    assert (
        permuted_lcp_array(data, suffix_array(data))[suffix_order].tolist()
        == expected_lcp[: len(text)]
    )


@pytest.mark.parametrize(
    "length, segments_per_anchor", [(100, 1024), (100, 2), (24, 1)]
)
def test_overlapping_passages_match_brute_force_with_skewed_anchors(
    spark, length, segments_per_anchor
):
    rng = random.Random(length)
    source = generate_text(1, 150, "bb")
    passages = [
        source[start : start + rng.randint(10, 260)]
        for start in rng.choices(range(700), k=40)
    ]
    passages += [
        "a" * 130,
        "ab" * 70,
        "abcdefg" * 16,
        generate_text(2, 9) * 3,
        "ü" * 51,
    ]
    rows = [
        (n, generate_text(n, 2).join(rng.sample(passages, rng.randint(0, 4))))
        for n in range(-5, 80)
    ]
    shuffled = rng.sample(rows, len(rows))
    assert run_substring_dedup(
        spark, shuffled, length, segments_per_anchor=segments_per_anchor
    ) == to_multiset(expected(rows, length))


def test_min_length_boundary_cases(spark):
    a = generate_text(1, 60)[:200]
    b = generate_text(2, 60)[:200]
    periodic_texts = [
        (generate_text(n, 30, "cc")[:n] * 101)[: 52 + n] for n in range(1, 70)
    ]
    texts = [
        a[:100],
        a[:99],
        a[:100],
        b[:60],
        b[60:120],
        b[:120],
        "x" * 100,
        "y" * 101,
        None,
        "",
        *periodic_texts,
    ]
    assert run_substring_dedup(spark, enumerate(texts), 100) == to_multiset(
        expected(enumerate(texts), 100)
    )


def test_handles_long_texts(spark):
    long_text = generate_text(1, 180_000)
    rows = [
        (1, long_text + long_text[500:900]),
        (2, "z" * 2_500_000),
        (3, long_text[2**20 - 70 : 2**20 + 70]),
    ]
    assert run_substring_dedup(spark, rows, 100) == to_multiset(expected(rows, 100))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = generate_text(1, 50)
    first_row, null_id_row = expected([(7, text), (None, text)], 100)
    assert run_substring_dedup(
        spark, [(None, text), (7, text), (7, text)], 100
    ) == to_multiset([first_row, first_row, null_id_row])
    assert sorted(
        len(row[3])
        for row in run_substring_dedup(spark, [(7, text + "a"), (7, text + "b")], 100)
    ) == [1, len(text) + 1]
    assert not run_substring_dedup(spark, [], 100)


def test_query_matches_brute_force(spark, sample_archive):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_archive, "documents")
    )
    expected_rows = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, kept_bytes in expected(rows, 100)
    ]
    assert to_multiset(repeated_passages(spark, sample_archive)) == to_multiset(
        expected_rows
    )
