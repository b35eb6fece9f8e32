from operator import mul

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from pagefold.llm.inner_products import BlockSizes, top_inner_products
from pagefold.llm.queries import NEAREST_EMBEDDINGS_SQL, find_nearest_embeddings
from tests.llm.support import to_multiset, make_df, write_table_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def expected(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("shape", ["uneven", "tied", "huge"])
def test_top_k_with_block_pruning_matches_brute_force(spark, shape):
    rng = np.random.default_rng(0)
    matrix = {
        "uneven": rng.normal(size=(600, 12))
        * rng.lognormal(3, 1, (600, 1))
        / np.arange(1, 13),
        "tied": rng.integers(-1, 2, (600, 3)),
        "huge": 10**9 + rng.integers(-2, 3, (600, 4)),
    }[shape]
    rows = list(enumerate(matrix.astype(int).tolist(), -50))
    actual = top_inner_products(
        make_df(spark, rows[::7], VECTORS_SCHEMA),
        make_df(spark, rows, VECTORS_SCHEMA),
        5,
        blocks=BlockSizes(20, 130),
    )
    assert to_multiset(actual) == to_multiset(expected(rows[::7], rows, 5))


def test_handles_nulls_duplicates_ragged_vectors_and_empty_input(spark):
    valid_rows = [(0, [1, 2]), (1, [-3]), (2, []), (3, [0, 0, 0]), (4, [-1, -1, 5])]
    vectors = make_df(
        spark,
        [
            *valid_rows,
            (0, [1, 2]),
            (0, [0, 9]),
            (5, None),
            (6, [1, None]),
            (None, [9, 9]),
        ],
        VECTORS_SCHEMA,
    )
    assert to_multiset(
        top_inner_products(vectors, vectors, 20, blocks=BlockSizes(2, 1))
    ) == to_multiset(expected(valid_rows, valid_rows, 20))
    assert top_inner_products(vectors, vectors.limit(0), 3).count() == 0
    assert top_inner_products(vectors.limit(0), vectors.limit(0), 3).count() == 0


def test_raises_if_scores_could_overflow(spark):
    vectors = make_df(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(ValueError, match="overflow"):
        top_inner_products(vectors, vectors, 1)


def test_query_matches_sql(spark, sample_archive, tmp_path):
    invalid_embeddings = [None, [float("nan"), 1], [1, float("inf")], [None, 1]]
    rows = list(
        zip(
            range(-40, 100, 10),
            [[0.5, -0.01], [0.2, 0.7], *invalid_embeddings, [0.0, 0.0], [-0.3, 0.99]],
        )
    )
    write_table_rows(
        str(tmp_path),
        "embeddings",
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
    )
    for archive_dir in (sample_archive, str(tmp_path)):
        result = duckdb.read_parquet(f"{archive_dir}/embeddings.parquet").query(
            "embeddings", NEAREST_EMBEDDINGS_SQL
        )
        assert to_multiset(find_nearest_embeddings(spark, archive_dir)) == to_multiset(
            result.fetchall()
        )
