"""Fit latent Dirichlet allocation (LDA) by expectation maximisation (EM) without shuffling documents.

Initialisation, priors and updates match ``pyspark.ml.clustering.LDA`` with the ``em`` optimiser, so the topics are
the same. That class shuffles every document's state twice per iteration. Here the state is co-located with the
document's terms, and only each task's aggregated topic-term counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import unwrap_udt

from pagefold.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Dirichlet prior for both the document-topic and topic-term distributions.
CONCENTRATION = 1.1
# A task holds weights for about this many terms at a time, regardless of how many documents it processes.
TERMS_PER_BLOCK = 2**15
# Number of vocabulary shards used to reduce the per-task counts in parallel.
N_SHARDS = 8
PASSES_PER_CHECKPOINT = 10


class _TermCountBlock(NamedTuple):
    """Concatenated sparse document vectors: the number of entries per document, feature indices and term counts."""

    lengths: np.ndarray
    slots: np.ndarray
    counts: np.ndarray


def fit_topics(
    vectors: DataFrame, n_features: int, n_topics: int, iterations: int, seed: int
) -> np.ndarray:
    """Fit LDA on sparse, non-empty ``features`` and return expected counts of shape ``(n_topics, n_features)``."""
    sc = vectors.sparkSession.sparkContext
    sparse = vectors.select(unwrap_udt("features").alias("vector")).select(
        "vector.indices", "vector.values"
    )
    blocks = sparse.mapInArrow(
        partial(_pack_blocks, TERMS_PER_BLOCK),
        "lengths binary, slots binary, counts binary",
    ).rdd
    state = blocks.mapPartitionsWithIndex(
        partial(_initialize_state, n_features, n_topics, seed)
    )
    try:
        totals = _aggregate_topic_counts(state.persist(StorageLevel.MEMORY_AND_DISK))
        active_features = np.flatnonzero(totals.any(0))
        totals = totals.take(active_features, 1)
        for iteration in range(1, iterations + 1):
            smoothing = CONCENTRATION - 1
            model = sc.broadcast(
                (
                    active_features,
                    (totals + smoothing)
                    / (totals.sum(1)[:, None] + n_features * smoothing),
                )
            )
            previous_state, state = state, state.mapPartitions(
                partial(_run_em_step, model, n_features)
            )
            state.persist(StorageLevel.MEMORY_AND_DISK)
            if (
                iteration % PASSES_PER_CHECKPOINT == 0
                and iteration < iterations
                and sc.getCheckpointDir()
            ):
                state.checkpoint()
            try:
                totals = _aggregate_topic_counts(state)
            finally:
                previous_state.unpersist()
                model.unpersist()
    finally:
        state.unpersist()
    topics = np.zeros((n_topics, n_features))
    topics[:, active_features] = totals
    return topics


def _pack_blocks(
    terms_per_block: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["indices"].value_lengths().to_numpy()
        indices, counts = (
            column.flatten().to_numpy().astype(np.int32) for column in batch.columns
        )
        offsets = np.append(0, lengths.cumsum())
        _, block_starts = np.unique(offsets[:-1] // terms_per_block, return_index=True)
        for start, end in pairwise([*block_starts, len(lengths)]):
            term_slice = slice(offsets[start], offsets[end])
            arrays = (lengths[start:end], indices[term_slice], counts[term_slice])
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], names=_TermCountBlock._fields
            )


def _initialize_state(
    n_features: int, n_topics: int, seed: int, partition: int, rows: Iterable[Row]
) -> Iterator[tuple]:
    """Yield a partition's initial state, with random soft topic assignments for each term in each document."""
    rng = _JavaRandom(seed + partition)
    totals = np.zeros((n_topics, n_features))
    for row in rows:
        block = _TermCountBlock(*(np.frombuffer(packed, np.int32) for packed in row))
        weights = (
            rng.doubles(len(block.slots) * n_topics).reshape(-1, n_topics).T.copy()
        )
        yield None, (*block, _assign_topic_counts(block, weights, block.slots, totals))
    yield from enumerate(np.array_split(totals, N_SHARDS, 1))


def _run_em_step(
    model: Broadcast, n_features: int, state: Iterable[tuple]
) -> Iterator[tuple]:
    """Run one EM step on a partition. Yield blocks with document-topic counts, then topic-term totals keyed by shard."""
    active_features, topic_term_probs = model.value
    feature_to_column = np.zeros(n_features, np.intp)
    totals = np.zeros(topic_term_probs.shape)
    feature_to_column[active_features] = np.arange(len(active_features))
    for *arrays, doc_topic_counts in (
        value for shard_id, value in state if shard_id is None
    ):
        block = _TermCountBlock(*arrays)
        columns = feature_to_column[block.slots]
        weights = topic_term_probs.take(columns, 1)
        weights *= np.repeat(doc_topic_counts + (CONCENTRATION - 1), block.lengths, 1)
        yield None, (*block, _assign_topic_counts(block, weights, columns, totals))
    yield from enumerate(np.array_split(totals, N_SHARDS, 1))


def _assign_topic_counts(
    block: _TermCountBlock, weights: np.ndarray, columns: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Split term counts across topics by weight, update ``totals`` in place and return the document-topic counts."""
    expected_counts = weights * (block.counts / weights.sum(0))
    for topic_totals, increments in zip(totals, expected_counts, strict=True):
        np.add.at(topic_totals, columns, increments.view(topic_totals.dtype))
    return np.add.reduceat(expected_counts, block.lengths.cumsum() - block.lengths, 1)


def _aggregate_topic_counts(state: RDD) -> np.ndarray:
    shards = (
        state.filter(lambda item: item[0] is not None)
        .reduceByKey(np.add, N_SHARDS)
        .collectAsMap()
    )
    return np.hstack([shards[shard_id] for shard_id in range(N_SHARDS)])


class _JavaRandom:
    """Vectorised ``java.util.Random``, so that a seed produces the same sequence as in ``pyspark.ml``."""

    FACTOR, INCREMENT, MASK = 0x5DEECE66D, 11, 2**48 - 1

    def __init__(self, seed: int) -> None:
        self._state = (seed ^ self.FACTOR) & self.MASK

    def doubles(self, count: int) -> np.ndarray:
        # Each delta between consecutive states is the previous delta multiplied by FACTOR.
        deltas = np.full(2 * count, self.FACTOR, np.uint64)
        deltas[0] = (self._state * (self.FACTOR - 1) + self.INCREMENT) & self.MASK
        states = (deltas.cumprod().cumsum() + np.uint64(self._state)) & np.uint64(
            self.MASK
        )
        self._state = int(states[-1])
        return ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2**53
