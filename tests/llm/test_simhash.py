import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pagefold.llm.golay import decode, fuzzy_keys
from pagefold.llm.queries import near_duplicates
from pagefold.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_similarity_edges,
)
from tests.llm.support import to_multiset, make_df, generate_text, read_table_rows


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_pairs_within_distance(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_golay_code_is_perfect():
    assert (np.bincount(decode(np.arange(2**23))) == 2048).all()


def test_fingerprints_within_hamming_distance_three_share_a_key():
    error_masks = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(64), weight)
    ]
    for value in [
        0,
        2**64 - 1,
        *(random.Random(seed).getrandbits(64) for seed in range(10)),
    ]:
        keys = fuzzy_keys(
            (np.array(error_masks, np.uint64) ^ np.uint64(value)).view(np.int64)
        )
        is_shared = np.isin(keys.values, keys.values[: keys.lengths[0]])
        assert np.logical_or.reduceat(is_shared, keys.starts).all()


@pytest.mark.parametrize("distance, bucket_size", [(3, 1024), (3, 16), (2, 16), (0, 8)])
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, distance, bucket_size
):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(700):
        error_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ error_mask
        )
    fingerprints = [value - 2**63 for value in fingerprints]
    edges = build_similarity_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        distance,
        bucket_size,
    )
    assert groups(fingerprints, edges.distinct().collect()) == groups(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_query_matches_brute_force(spark, sample_archive):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_table_rows(sample_archive, "documents")
    }
    component_by_fingerprint = groups(
        fingerprints.values(), find_pairs_within_distance(fingerprints.values())
    )
    min_id_by_fingerprint = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (
            n,
            f"{value:016x}",
            min(map(min_id_by_fingerprint.get, component_by_fingerprint[value])),
        )
        for n, value in fingerprints.items()
    ]
    assert to_multiset(near_duplicates(spark, sample_archive)) == to_multiset(expected)


def test_handles_edge_case_texts_and_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        None,
        "",
        " \t",
        "One",
        "one",
        "É a",
        "é A",
        "a b c\x0bd\x1ce",
        "a b c d",
        long_text,
        long_text + " more",
    ]
    rows = [
        *enumerate(texts),
        (3, "One"),
        (3, "ONE"),
        (3, "other"),
        (None, "one"),
        (None, "alone"),
    ]
    documents = make_df(spark, rows)
    actual = find_near_duplicates(documents).collect()
    component_ids = [0, 0, 0, 3, 3, 5, 6, 7, 8, 9, 9, 3, 3, 3, 3, None]
    expected = [
        (doc_id, fingerprint(text), component_id)
        for (doc_id, text), component_id in zip(rows, component_ids, strict=True)
    ]
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_multiset(expected)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        zip([0, 3, 3, 5, 6, 7, 8, 9, None])
    )
    assert drop_near_duplicates(make_df(spark, [])).count() == 0


def test_raises_if_max_distance_exceeds_supported_limit(spark):
    with pytest.raises(ValueError, match="max_distance"):
        build_similarity_edges(spark.range(1).toDF("fingerprint"), max_distance=4)
