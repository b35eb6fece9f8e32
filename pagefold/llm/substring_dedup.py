"""Exact substring deduplication with suffix arrays (based on Lee et al., 2022), sharded by content.

A *window* is a substring of ``length`` bytes, and its *anchor* is its minimizer: the smallest hash among its
``reach`` overlapping n-grams. Equal windows have equal anchors, so sharding by anchor puts all occurrences of a
window, from any document, in one small suffix array. Adjacent windows usually share an anchor and are shuffled
together as one *segment*. Hashes are only used to partition and prune; matches are confirmed by comparing bytes.

1. Prune windows with a unique anchor, which cannot repeat. The rest are *candidates* (the ``suspects`` column).
2. Extract the candidates' segments. Deduplicate them before the shuffle, keeping the earliest occurrence,
   and replace anchors that have too many distinct segments with more selective ones.
3. Build a suffix array per shard to find the first occurrence of each window.
4. Remove all other candidates from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    struct,
    xxhash64,
)

from pagefold.llm.batches import (
    HASH_MULTIPLIER,
    RaggedArray,
    bounded_slices,
    sliding_uint64_view,
    list_array,
    hash64,
    concat_ranges,
    run_starts,
    struct_array,
    use_small_batches,
    rebatch_by_key,
)
from pagefold.llm.corpus import text_bytes
from pagefold.llm.suffix_array import permuted_lcp_array, suffix_array
from pagefold.operators.skew import skew_join
from pagefold.session import preferring
from pagefold.sinks.scratch import materialize, materialize_counted

MIN_LENGTH = 24
# Composite key that identifies a document and defines its sort order in the corpus.
_DOCUMENT_KEY = ["order", "text_hash"]
_DOCUMENT_KEY_SCHEMA = "order long, text_hash long"
_WINDOWS_PER_PASSAGE = 2**20
_WINDOWS_PER_BATCH = 2**14

# Each step materializes its result, so its shuffle files can be deleted without waiting for garbage collection.
_DISK_SAVING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# The row that represents an anchor depends on input order. If a retried task sees a different order,
# Spark must detect the mismatch and rerun the downstream tasks.
_SHUFFLE_CHECKSUM_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


class _Spans(NamedTuple):
    """Half-open ranges ``[start, end)``, each within the text of one ``row`` of a batch."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, selection: np.ndarray | slice) -> _Spans:
        return _Spans(self.row[selection], self.start[selection], self.end[selection])


def remove_repeated_passages(
    documents: DataFrame, length: int = 100, segments_per_anchor: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes for each input row.

    A byte is removed if it is part of a ``length``-byte substring that also starts earlier: in a document with a
    smaller id, or at a lower offset in the same text. Substrings never cross documents. ``removed`` lists the maximal
    ranges as ``start`` and ``end``; they may split a multi-byte character, so ``kept`` is binary.

    Null texts are treated as empty and null ids sort last. Different texts with the same id are ordered by hash.
    Duplicate rows count as one document and get the same result. Extra columns are ignored. ``segments_per_anchor``
    limits how much one task must hold at once and does not affect the result.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH}")
    use_small_batches(documents.sparkSession)
    reach = length * 2 // 3
    texts = documents.select(
        col("doc_id").cast("long"),
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("order"),
        xxhash64(text_bytes()).alias("text_hash"),
        text_bytes().alias("bytes"),
    )
    with preferring(documents.sparkSession, _DISK_SAVING_CONF):
        with preferring(documents.sparkSession, _SHUFFLE_CHECKSUM_CONF):
            candidates = materialize(
                _collect_spans_by_document(
                    _find_candidate_spans(texts, length, reach), "suspects"
                ),
                "suspects",
            )
        passages = texts.join(candidates, _DOCUMENT_KEY).selectExpr(
            *_DOCUMENT_KEY, "bytes", "suspects", "0 AS start"
        )
        segments = _split_skewed_anchors(
            _build_distinct_segments(passages, length, reach),
            length,
            reach,
            segments_per_anchor,
        )
        shards = segments.repartition("anchor").sortWithinPartitions("anchor")
        first_spans = shards.mapInArrow(
            partial(_find_first_occurrences, length),
            f"{_DOCUMENT_KEY_SCHEMA}, start int, end int",
        )
        doc_spans = materialize(
            candidates.join(
                _collect_spans_by_document(first_spans, "firsts"), _DOCUMENT_KEY, "left"
            ),
            "verdicts",
        )
    output_schema = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
    texts_with_spans = texts.join(doc_spans, _DOCUMENT_KEY, "left").select(
        "doc_id", "bytes", "suspects", "firsts"
    )
    return texts_with_spans.mapInArrow(
        partial(_remove_repeated_spans, length), output_schema
    )


def _find_candidate_spans(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """Return the spans of windows whose anchor occurs more than once in the corpus."""
    schema = f"{_DOCUMENT_KEY_SCHEMA}, start int, end int, anchor long, repeats boolean"
    occurrences = texts.drop("doc_id").mapInArrow(
        partial(_emit_anchor_occurrences, length, reach), schema
    )
    return occurrences.selectExpr(
        "*", "count(*) OVER (PARTITION BY anchor) AS n"
    ).where("repeats OR n > 1")


def _collect_spans_by_document(spans: DataFrame, alias: str) -> DataFrame:
    return spans.groupBy(_DOCUMENT_KEY).agg(
        collect_set(expr("shiftleft(bigint(start), 32) | end")).alias(alias)
    )


def _build_distinct_segments(passages: DataFrame, length: int, reach: int) -> DataFrame:
    """Return the distinct candidate segments in the passages, each with its anchor and earliest position."""
    schema = f"{_DOCUMENT_KEY_SCHEMA}, start int, anchor long, bytes binary"
    segments = passages.mapInArrow(partial(_extract_segments, length, reach), schema)
    earliest = segments.groupBy("anchor", "bytes").agg(
        F.min(struct(*_DOCUMENT_KEY, "start")).alias("place")
    )
    return materialize(earliest.select("place.*", "anchor", "bytes"), "segments")


def _split_skewed_anchors(
    segments: DataFrame, length: int, reach: int, limit: int
) -> DataFrame:
    """Re-split the segments of skewed anchors using longer n-grams. At ``reach=1`` the whole window is hashed."""
    within_limit = []
    while reach > 1:
        skewed, n_skewed = materialize_counted(
            segments.groupBy("anchor").count().where(col("count") > limit)
        )
        if not n_skewed:
            break
        within_limit.append(skew_join(segments, skewed, "anchor", "left_anti"))
        all_windows = array((F.length("bytes") - length + 1).cast("long"))
        passages = skew_join(segments, skewed, "anchor", "left_semi").withColumn(
            "suspects", all_windows
        )
        reach = max(reach // 5, 1)
        segments = _build_distinct_segments(passages, length, reach)
    return reduce(DataFrame.unionByName, within_limit, segments)


def _emit_anchor_occurrences(
    length: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchor per batch, so that a hot anchor sends few rows to the task that counts it.

    Later runs of an anchor are known to repeat. They are merged and spread across partitions with synthetic anchors.
    """
    for batch in batches:
        texts = RaggedArray.of_bytes(batch["bytes"])
        windows = _Spans(
            np.arange(len(texts)), np.zeros(len(texts), int), texts.lengths - length + 1
        )
        for runs, anchors, repeats_in_run in _iter_anchor_runs(
            texts, windows.take(windows.end > 0), length, reach
        ):
            codes, distinct = pd.factorize(anchors)
            is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
            repeats = (np.bincount(codes) > 1) | repeats_in_run[is_first]
            yield _spans_to_batch(
                batch, runs.take(is_first), anchor=distinct, repeats=repeats
            )
            later = _merge_spans(runs.take(~is_first))
            salts = hash64(
                (
                    batch["order"].to_numpy()[later.row]
                    + (later.start + later.row << 32)
                ).view(np.uint64)
            )
            yield _spans_to_batch(
                batch,
                later,
                anchor=salts.view(np.int64),
                repeats=np.ones(len(salts), bool),
            )


def _extract_segments(
    length: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = RaggedArray.of_bytes(batch["bytes"])
        offsets = batch["start"].to_numpy()
        for runs, anchors, _ in _iter_anchor_runs(
            texts, _merge_spans(_unpack_spans(batch["suspects"])), length, reach
        ):
            spans, run_indices = _split_spans(runs, reach)
            segments = _extract_span_bytes(texts, spans, length - 1)
            shifted = spans._replace(start=spans.start + offsets[spans.row])
            yield _spans_to_batch(
                batch, shifted, anchor=anchors[run_indices], bytes=segments.to_binary()
            ).drop_columns(["end"])


def _find_first_occurrences(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows with no earlier occurrence. Each batch of complete anchor groups is one shard."""
    for shard in rebatch_by_key(batches, "anchor"):
        # Sort segments in corpus order so that a window's first occurrence has the smallest position.
        shard = shard.sort_by(
            [(name, "ascending") for name in (*_DOCUMENT_KEY, "start")]
        )
        segments = RaggedArray.of_bytes(shard["bytes"])
        size = len(segments.values)
        suffixes = suffix_array(segments.values)
        group_ids = np.cumsum(
            (permuted_lcp_array(segments.values, suffixes) < length)[suffixes]
        )
        is_window = np.zeros(size, bool)
        is_window[concat_ranges(segments.starts, segments.lengths - length + 1)] = True
        windows = np.flatnonzero(is_window[suffixes])
        is_first = np.zeros(size, bool)
        is_first[
            np.minimum.reduceat(suffixes[windows], run_starts(group_ids[windows]))
        ] = True
        starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        rows = segments.row_at(starts)
        offsets = shard["start"].to_numpy()[rows] - segments.starts[rows]
        yield _spans_to_batch(shard, _Spans(rows, starts + offsets, ends + offsets))


def _remove_repeated_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = RaggedArray.of_bytes(batch["bytes"])
        row_ids = np.arange(len(texts) + 1)
        repeated = _subtract_spans(
            _merge_spans(_unpack_spans(batch["suspects"])),
            _unpack_spans(batch["firsts"]),
        )
        removed = _merge_spans(repeated._replace(end=repeated.end + length - 1))
        remaining = _subtract_spans(
            _Spans(row_ids[:-1], np.zeros(len(texts), int), texts.lengths), removed
        )
        chunks = _extract_span_bytes(texts, remaining)
        spans = list_array(
            np.searchsorted(removed.row, row_ids),
            struct_array(start=removed.start, end=removed.end),
        )
        kept = RaggedArray(
            chunks.values, chunks.offsets[np.searchsorted(remaining.row, row_ids)]
        ).to_binary()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.lengths,
                "removed": spans,
                "kept": kept,
            }
        )


def _iter_anchor_runs(
    texts: RaggedArray, windows: _Spans, length: int, reach: int
) -> Iterator[tuple[_Spans, np.ndarray, np.ndarray]]:
    """Yield runs of windows that share an anchor, their anchors, and whether each anchor repeats within its run."""
    passages, _ = _split_spans(windows, _WINDOWS_PER_PASSAGE)
    for chunk in map(
        passages.take, bounded_slices(passages.end - passages.start + length)
    ):
        data = _extract_span_bytes(texts, chunk, length - 1)
        anchors, repeats = _compute_anchors(data.values, length, reach)
        last_windows = data.offsets[1:] - length
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        is_boundary[data.starts] = is_boundary[last_windows + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:]
        passage_ids = data.row_at(starts)
        in_bounds = starts <= last_windows[passage_ids]
        offsets = (chunk.start - data.starts)[passage_ids]
        runs = _Spans(chunk.row[passage_ids], starts + offsets, ends + offsets).take(
            in_bounds
        )
        yield runs, anchors[starts[in_bounds]].view(np.int64), np.logical_or.reduceat(
            repeats, starts
        )[in_bounds]


def _compute_anchors(
    data: np.ndarray, length: int, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum hash over ``reach`` n-grams, and whether that n-gram recurs in the next window."""
    ngram_size = length - reach + 1
    n_windows = len(data) - length + 1
    anchors = np.empty(n_windows, np.uint64)
    is_leading = np.empty(n_windows, bool)
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        chunk = slice(start, start + _WINDOWS_PER_BATCH)
        word_hashes = hash64(sliding_uint64_view(data[start : chunk.stop + length - 1]))
        hashes = word_hashes[ngram_size - 8 :].copy()
        for offset in range(0, ngram_size - 8, 8):
            hashes *= HASH_MULTIPLIER
            hashes += word_hashes[offset : offset + len(hashes)]
        min_hashes, covered = hashes, 1
        while covered < reach:
            step = min(covered, reach - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        anchors[chunk], is_leading[chunk] = (
            min_hashes,
            min_hashes == hashes[: len(min_hashes)],
        )
    return anchors, is_leading & np.append(anchors[1:] == anchors[:-1], False)


def _spans_to_batch(
    batch: pa.RecordBatch, spans: _Spans, **extra_cols: pa.Array | np.ndarray
) -> pa.RecordBatch:
    bounds = {"start": spans.start.astype(np.int32), "end": spans.end.astype(np.int32)}
    return pa.record_batch(
        {name: batch[name].take(spans.row) for name in _DOCUMENT_KEY}
        | bounds
        | extra_cols
    )


def _unpack_spans(span_lists: pa.Array) -> _Spans:
    """Decode the bit-packed spans produced by ``_collect_spans_by_document``."""
    packed = span_lists.flatten().to_numpy()
    return _Spans(
        span_lists.value_parent_indices().to_numpy().astype(np.int64),
        packed >> 32,
        packed & 2**32 - 1,
    )


def _merge_spans(spans: _Spans) -> _Spans:
    """Sort spans and merge those that are adjacent or overlapping."""
    starts = np.sort(spans.row << 32 | spans.start)
    ends = np.sort(spans.row << 32 | spans.end)
    is_gap = starts[1:] > ends[:-1]
    return _between(
        np.concatenate([starts[:1], starts[1:][is_gap], ends[:-1][is_gap], ends[-1:]])
    )


def _subtract_spans(outer: _Spans, inner: _Spans) -> _Spans:
    """Subtract ``inner`` spans from the ``outer`` spans that contain them. Spans within each input must be disjoint."""
    return _between(
        np.concatenate(
            [spans.row << 32 | bound for spans in (outer, inner) for bound in spans[1:]]
        )
    )


def _between(bounds: np.ndarray) -> _Spans:
    """Sort the bounds and pair them into non-empty spans: first to second, third to fourth, and so on."""
    starts, ends = np.sort(bounds).reshape(-1, 2).T
    return _Spans(starts >> 32, starts & 2**32 - 1, ends & 2**32 - 1).take(
        starts < ends
    )


def _split_spans(spans: _Spans, max_size: int) -> tuple[_Spans, np.ndarray]:
    """Split spans into chunks of at most ``max_size`` positions, and return each chunk's source span index too."""
    n_chunks = -((spans.start - spans.end) // max_size)
    source = np.repeat(np.arange(len(n_chunks)), n_chunks)
    starts = spans.start[source] + concat_ranges(0, n_chunks) * max_size
    return (
        _Spans(
            spans.row[source], starts, np.minimum(starts + max_size, spans.end[source])
        ),
        source,
    )


def _extract_span_bytes(
    texts: RaggedArray, spans: _Spans, extra_bytes: int = 0
) -> RaggedArray:
    """Return the bytes of each span, extended by ``extra_bytes`` past its end."""
    starts = texts.starts[spans.row] + spans.start
    sizes = spans.end - spans.start + extra_bytes
    data = texts.values.data
    joined = b"".join(
        [
            data[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
    )
    return RaggedArray.of_lengths(np.frombuffer(joined, np.uint8), sizes)
