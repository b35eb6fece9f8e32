from hashlib import sha256

import duckdb
import pytest

from pagefold.llm.exact_dedup import (
    build_chunk_manifests,
    drop_exact_duplicates,
    find_exact_duplicates,
    chunk_documents,
)
from pagefold.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.support import to_multiset, make_df, generate_text
from tests.support import physical_plan

A = generate_text(1, 300)
B = generate_text(2, 300, "cc")
TEXTS = [
    A,
    A,
    A + " ",
    A.upper(),
    A + B,
    B + A,
    B + A,
    A + A,
    None,
    "",
    " ",
    "é",
    "é",
    "a" * 999,
    "a" * 1000,
]
ROWS = [
    *enumerate(TEXTS),
    (1, A),
    (1, B),
    (None, A),
    (None, "alone"),
    *((n, f"text {n}") for n in range(20, 60)),
]


def expected(rows):
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max((n for n in ids if n is not None), default=None)
        yield doc_id, keep_id, len(ids), doc_id == keep_id, sha256(
            (text or "").encode()
        ).hexdigest()


@pytest.mark.parametrize("chunk_bytes, digest_bits", [(2048, 64), (32, 64), (32, 2)])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark, chunk_bytes, digest_bits
):
    assert to_multiset(
        find_exact_duplicates(make_df(spark, ROWS), chunk_bytes, digest_bits)
    ) == to_multiset(expected(ROWS))


def test_distinguishes_long_texts_that_differ_only_at_the_end(spark):
    rows = list(enumerate(A * 2000 + suffix for suffix in "aba"))
    assert to_multiset(find_exact_duplicates(make_df(spark, rows))) == to_multiset(
        expected(rows)
    )


def test_chunk_manifests_reconstruct_texts_and_are_stable_after_insertion(spark):
    texts = [A, "Something before. " + A, B, ""]
    documents = make_df(spark, enumerate(texts))
    chunks = dict(
        chunk_documents(documents, 64, 3).select("chunk_id", "chunk").collect()
    )
    manifests = dict(
        build_chunk_manifests(documents, 64, 3).select("doc_id", "recipe").collect()
    )
    assert [b"".join(map(chunks.get, manifests[n])).decode() for n in range(4)] == texts
    assert len(manifests[0]) > 10 and manifests[0][-10:] == manifests[1][-10:]


def test_dedup_keeps_one_full_row_per_text(spark):
    documents = make_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        {row for row, result in zip(ROWS, expected(ROWS)) if result[3]}
    )
    assert drop_exact_duplicates(make_df(spark, [])).count() == 0


def test_dedup_shuffles_texts_once(spark):
    assert (
        physical_plan(drop_exact_duplicates(make_df(spark, ROWS))).count(
            "Exchange hashpartitioning(key"
        )
        <= 2
    )


def test_query_matches_sql(spark, sample_archive):
    result = duckdb.read_parquet(f"{sample_archive}/documents.parquet").query(
        "documents", EXACT_DUPLICATES_SQL
    )
    assert to_multiset(exact_duplicates(spark, sample_archive)) == to_multiset(
        result.fetchall()
    )
