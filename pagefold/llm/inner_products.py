"""Exact maximum inner product search over integer vectors, based on Li et al., "FEXIPRO" (2017).

Candidates are scanned by descending norm, so a query terminates early once the product of the norms falls
below its k-th best score. Vectors are rotated onto the candidates' singular vectors. The leading coordinates
then account for most of an inner product, and Cauchy-Schwarz bounds the rest by the residual norms. Exact
integer products are computed only for pairs whose upper bound reaches the k-th best score.

Queries and candidates are cogrouped in blocks of bounded size. Each query is first scored against the
highest-norm candidates, and the resulting threshold is used to prune the remaining blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    transform,
    when,
)

from pagefold.llm.batches import positions_in_runs, concat_ranges
from pagefold.operators.skew import skew_join, top_per_group
from pagefold.sinks.scratch import materialize

# Bounds are relaxed by this fraction of the product of the two norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9
_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_QUERIES_AT_ONCE = 256
_CANDIDATES_AT_ONCE = 4096
_VALUES_AT_ONCE = 2**18


@dataclass(frozen=True)
class BlockSizes:
    """Maximum number of queries and candidates that a task holds at a time."""

    queries: int = 8192
    candidates: int = 16384


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is not finite."""
    return transform(
        vector, lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    energy: float = 0.85,
    blocks: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return each query's top ``k`` candidates, or all if there are fewer: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A candidate with the query's
    own ID is excluded, and ties go to the smaller ID. Rows with a null ID, vector or component are dropped. Rows
    are deduplicated by ID, keeping the greatest vector. Shorter vectors are zero-padded. Raises ``ValueError`` if
    the product of the norms could overflow a long. ``energy`` is the fraction of the squared singular values
    that the leading coordinates must cover; neither it nor ``blocks`` affects the result.
    """
    queries, query_dim, max_query_norm = _assign_blocks(
        queries, blocks.queries, "query_block"
    )
    candidates, candidate_dim, max_candidate_norm = _assign_blocks(
        candidates, blocks.candidates, "block"
    )
    if max_query_norm * max_candidate_norm * (1 + _TOLERANCE) >= 2**63:
        raise ValueError("the inner products of these vectors may overflow 64 bits")
    search = _TopKSearch(
        k,
        *_compute_singular_vectors(
            candidates, max(candidate_dim, query_dim, 1), energy
        ),
    )

    def search_blocks(routed_queries: DataFrame) -> DataFrame:
        tile_keys = ["query_block", "block"]
        routed_candidates = skew_join(
            candidates, routed_queries.select(tile_keys).distinct(), "block"
        )
        sides = routed_queries.select(
            *tile_keys, "vec_id", "vector", "floor"
        ), routed_candidates.select(*tile_keys, "vec_id", "vector", "norm")
        # Both sides share lineage, so re-alias their columns to avoid ambiguous references.
        grouped_queries, grouped_candidates = (
            side.toDF(*side.columns).groupBy(tile_keys) for side in sides
        )
        return grouped_queries.cogroup(grouped_candidates).applyInArrow(
            lambda left, right: search.run(left, right), _MATCH_SCHEMA
        )

    seed_matches = materialize(
        search_blocks(
            queries.selectExpr("*", "0L AS block", "double('-inf') AS floor")
        ),
        "seeds",
    )
    kth_score = expr(f"IF(count(*) = {k}, double(min(score)), double('-inf')) AS floor")
    thresholds = seed_matches.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
    queries_with_thresholds = queries.join(thresholds, "vec_id", "left").fillna(
        float("-inf"), ["floor"]
    )
    last_query_block = queries.agg(coalesce(F.max("query_block"), lit(0))).scalar()
    remaining_blocks = (
        candidates.filter("block > 0")
        .groupBy("block")
        .agg(F.max("norm").alias("longest"))
    )
    tiles = remaining_blocks.withColumn(
        "query_block", explode(sequence(lit(0).cast("long"), last_query_block))
    )
    active_queries = skew_join(queries_with_thresholds, tiles, "query_block").filter(
        f"norm * longest * (1 + {_TOLERANCE}) >= floor"
    )
    top_matches = top_per_group(
        seed_matches.unionByName(search_blocks(active_queries)),
        ["query_id"],
        [desc("score"), "vec_id"],
        k,
    )
    return top_matches.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _assign_blocks(
    vectors: DataFrame, block_size: int, block_column: str
) -> tuple[DataFrame, int, float]:
    """Assign valid vectors to blocks by descending ``norm``, and return them with their maximum dimension and norm."""
    valid = vectors.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    max_vector = F.max("vector").cast("array<long>").alias("vector")
    deduplicated = valid.groupBy(expr("bigint(vec_id) AS vec_id")).agg(max_vector)
    with_norms = deduplicated.withColumn(
        "norm", expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")
    )
    # The generated ID has the sorted partition's ID in its upper bits and the row number in its lower 33 bits.
    indexed = with_norms.orderBy(desc("norm"), "vec_id").withColumn(
        "place", monotonically_increasing_id()
    )
    materialized = materialize(
        indexed.withColumn("part", shiftright("place", 33)), "vectors"
    )
    partition_stats = sorted(
        materialized.groupBy("part")
        .agg(count("*"), F.max(size("vector")), F.max("norm"))
        .collect()
    )
    partition_ids, counts, dims, norms = zip(*partition_stats or [(0, 0, 0, 0.0)])
    offsets = pa.table(
        {
            "part": partition_ids,
            "shift": np.left_shift(partition_ids, 33) - (np.cumsum(counts) - counts),
        }
    )
    with_offsets = materialized.join(
        broadcast(vectors.sparkSession.createDataFrame(offsets)), "part"
    )
    with_blocks = with_offsets.selectExpr(
        f"(place - shift) div {block_size} AS {block_column}",
        "vec_id",
        "vector",
        "norm",
    )
    return with_blocks, max(dims), max(norms)


def _compute_singular_vectors(
    vectors: DataFrame, dim: int, energy: float
) -> tuple[np.ndarray, int]:
    """Return all right singular vectors as columns, by descending singular value, and the number needed to cover ``energy``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            rows = _to_matrix(batch["vector"], dim).astype(float)
            total += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_grams = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    cells = partial_grams.groupBy("cell").sum("value").toArrow()
    gram = np.zeros((dim, dim))
    gram.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    singular_vectors, eigenvalues, _ = np.linalg.svd(gram)
    return (
        singular_vectors,
        int(np.searchsorted(np.cumsum(eigenvalues), energy * eigenvalues.sum())) + 1,
    )


@dataclass(frozen=True)
class _TopKSearch:
    k: int
    directions: np.ndarray
    n_leading: int

    def run(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return each query's top-k matches in one candidate block that reach its score threshold (``floor``)."""
        candidates = candidates.sort_by(
            [("norm", "descending"), ("vec_id", "ascending")]
        )
        vectors = _to_matrix(
            candidates["vector"].combine_chunks(), len(self.directions)
        )
        block = (
            candidates["vec_id"].to_numpy(),
            candidates["norm"].to_numpy(),
            vectors,
            self._sketch(vectors),
        )
        matches = [
            self._best(batch, *block)
            for batch in queries.combine_chunks().to_batches(_QUERIES_AT_ONCE)
        ]
        return pa.table(
            list(np.hstack([np.zeros((3, 0), np.int64), *matches])),
            ["query_id", "vec_id", "score"],
        )

    def _sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading rotated coordinates and residual norm. Sketch inner products upper-bound the exact ones."""
        rotated = vectors.astype(float) @ self.directions
        return np.column_stack(
            [
                rotated[:, : self.n_leading],
                np.linalg.norm(rotated[:, self.n_leading :], axis=1),
            ]
        )

    def _best(
        self,
        queries: pa.RecordBatch,
        ids: np.ndarray,
        norms: np.ndarray,
        vectors: np.ndarray,
        sketches: np.ndarray,
    ) -> np.ndarray:
        query_ids = queries["vec_id"].to_numpy()
        thresholds = queries["floor"].to_numpy().copy()
        query_vectors = _to_matrix(queries["vector"], len(self.directions))
        query_sketches = self._sketch(query_vectors)
        query_norms = np.linalg.norm(query_sketches, axis=1)
        top_matches, start = np.zeros((3, 0), np.int64), 0
        while start < len(ids) and len(
            active := np.flatnonzero(
                query_norms * norms[start] * (1 + _TOLERANCE) >= thresholds
            )
        ):
            # Start with small candidate batches, because the thresholds rise fastest early on.
            end = start + min(start + 4 * self.k, _CANDIDATES_AT_ONCE)
            relaxed_thresholds = (
                thresholds[active] - _TOLERANCE * query_norms[active] * norms[start]
            )
            rows, columns = np.nonzero(
                query_sketches[active] @ sketches[start:end].T
                >= relaxed_thresholds[:, None]
            )
            rows, columns = active[rows], columns + start
            pair_batches = np.array_split(
                np.arange(len(rows)),
                len(rows) * vectors.shape[1] // _VALUES_AT_ONCE + 1,
            )
            scores = np.concatenate(
                [
                    np.einsum(
                        "ij,ij->i", query_vectors[rows[batch]], vectors[columns[batch]]
                    )
                    for batch in pair_batches
                ]
            )
            is_match = (scores >= thresholds[rows]) & (ids[columns] != query_ids[rows])
            top_matches = np.hstack(
                [top_matches, np.array([rows, ids[columns], scores])[:, is_match]]
            )
            top_matches = top_matches[
                :, np.lexsort((top_matches[1], -top_matches[2], top_matches[0]))
            ]
            ranks = positions_in_runs(top_matches[0])
            kth_matches = top_matches[:, ranks == self.k - 1]
            thresholds[kth_matches[0]], top_matches, start = (
                kth_matches[2],
                top_matches[:, ranks < self.k],
                end,
            )
        return np.array([query_ids[top_matches[0]], top_matches[1], top_matches[2]])


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix.flat[
        concat_ranges(np.arange(len(vectors)) * dim, vectors.value_lengths().to_numpy())
    ] = vectors.flatten()
    return matrix
