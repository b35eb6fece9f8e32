"""Document quality scoring, defined as the expected fraction of text in good lines.

A conditional random field (CRF) labels each line good or bad using features of the line and its two
neighbours. It is fitted on a bounded sample of labelled documents; scoring then takes a single pass
over the texts, with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from pagefold.llm.batches import (
    RaggedArray,
    DictionaryEncodedWords,
    list_array,
    map_texts,
    hash64,
    struct_array,
    sanitize_utf8,
)
from pagefold.llm.crf import LinearChainCRF, Features

RESULT_TYPE = "struct<score double, lines array<struct<number int, good float>>>"

# Byte classes whose ratios are used as line features. All other bytes are classed as symbols.
_BYTE_CLASSES = {
    "space": b" \t\n\v\f\r",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "pause": b".,;:",
    "emphasis": b"!?",
    "beyond ASCII": bytes(range(128, 256)),
}
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, members in enumerate(_BYTE_CLASSES.values()) if byte in members),
            _N_BYTE_CLASSES - 1,
        )
        for byte in range(256)
    ],
    np.uint8,
)
# Each line has one ratio per byte class plus seven other features, all bucketized into discrete levels.
_N_LINE_FEATURES = _N_BYTE_CLASSES + 7
_N_LEVELS = 16
_PADDING_LEVEL = _N_LEVELS - 1
_LINES_PER_BATCH = 2**15
_DOCUMENTS_PER_CHAIN = 3


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 4000,
    sample_lines: int = 16,
) -> LinearChainCRF:
    """Train the CRF on documents and their ``labels`` (``doc_id``, and ``quality`` 1 for good or 0 for bad).

    Training uses up to ``sample_documents`` hash-sampled labelled documents, and up to ``sample_lines``
    consecutive lines from a pseudo-random offset in each. Lines inherit their document's label, and documents
    are concatenated so that the CRF also sees transitions between good and bad lines. Null labels are ignored,
    multiple labels for an id are resolved by majority vote (good on a tie), and with no labels all lines score 0.5.
    """
    majority_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(expr("avg(quality) >= 0.5 AS good"))
    )
    sampled_labels = majority_labels.orderBy(xxhash64("doc_id")).limit(sample_documents)
    training_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    training_df = training_df.select(
        "good",
        xxhash64("text").alias("draw"),
        _encode_line_features("text").alias("traits"),
    )
    max_start_expr = (
        f"greatest(length(traits) div {_N_LINE_FEATURES} - {sample_lines}, 0)"
    )
    slice_expr = f"substring(traits, pmod(draw, {max_start_expr} + 1) * {_N_LINE_FEATURES} + 1, {sample_lines * _N_LINE_FEATURES}) AS traits"
    sample = (
        training_df.selectExpr("good", "draw", slice_expr)
        .distinct()
        .orderBy("draw", "good")
        .limit(sample_documents)
    )
    sample = sample.toArrow()

    slices = RaggedArray.of_bytes(sample["traits"].combine_chunks())
    line_features = slices.values.reshape(-1, _N_LINE_FEATURES)
    offsets = slices.offsets // _N_LINE_FEATURES
    chains = RaggedArray(
        np.arange(len(line_features)),
        np.append(offsets[:-1:_DOCUMENTS_PER_CHAIN], len(line_features)),
    )
    line_labels = np.repeat(sample["good"].to_numpy().astype(int), np.diff(offsets))
    crf_features = _build_crf_features(_add_neighbour_features(line_features, chains))
    shape = (2, 3 * _N_LINE_FEATURES * _N_LEVELS)
    return LinearChainCRF.fit(
        crf_features, chains, line_labels, shape, penalty=10.0, steps=50, step_size=0.05
    )


def score_quality(text: Column | str, model: LinearChainCRF) -> Column:
    """Score the quality of the full text, returning a struct of ``score`` and ``lines``.

    ``lines`` holds the zero-based ``number`` of each non-blank line and the probability that it is
    ``good``. ``score`` is the mean of these probabilities, weighted by line length in bytes. Null,
    empty and blank texts have no good lines and score 0.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        line_features, chains, line_numbers, lengths = _extract_line_features(texts)
        batches = np.array_split(
            _add_neighbour_features(line_features, chains),
            len(line_features) // _LINES_PER_BATCH + 1,
        )
        good_probs = model.marginals(
            np.concatenate(
                [model.emissions(_build_crf_features(batch)) for batch in batches]
            ),
            chains,
        )[:, 1]
        good_bytes, total_bytes = (
            np.bincount(chains.owners, weights, len(texts))
            for weights in (good_probs * lengths, lengths)
        )
        lines = list_array(
            chains.offsets,
            struct_array(number=line_numbers.astype(np.int32), good=good_probs),
        )
        return struct_array(
            score=np.minimum(good_bytes / np.maximum(total_bytes, 1), 1), lines=lines
        )

    return map_texts(score_batch, sanitize_utf8(text), RESULT_TYPE)


def _encode_line_features(text: str) -> Column:
    """Encode the features of all non-blank lines as a binary column, one byte per feature."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        line_features, chains, _, _ = _extract_line_features(texts)
        return RaggedArray(
            line_features.ravel(), chains.offsets * _N_LINE_FEATURES
        ).to_binary()

    return map_texts(encode_batch, sanitize_utf8(text), "binary")


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, RaggedArray, np.ndarray, np.ndarray]:
    """Return the feature matrix, per-text chains, line numbers and byte lengths of the non-blank lines."""
    documents = RaggedArray.of_bytes(texts)
    lines = RaggedArray(
        documents.values,
        np.union1d(documents.offsets, np.flatnonzero(documents.values == 10) + 1),
    )
    lengths = lines.lengths
    line_to_doc = documents.row_at(lines.starts)
    byte_classes = _BYTE_TO_CLASS[lines.values]
    non_space_positions = np.flatnonzero(byte_classes)
    non_space_offsets = np.searchsorted(non_space_positions, lines.offsets)
    non_blank_lines = np.flatnonzero(np.diff(non_space_offsets))

    def bucketize_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return np.ceil(
            np.sqrt(counts[non_blank_lines] / totals[non_blank_lines])
            * (_PADDING_LEVEL - 1)
        ).astype(np.uint8)

    def compute_ratio_feature(flags: np.ndarray, rows: RaggedArray) -> np.ndarray:
        return bucketize_ratio(
            np.add.reduceat(flags, rows.starts, dtype=np.int32), rows.lengths
        )

    words = DictionaryEncodedWords.of(lines).codes
    codes = words.values.astype(np.uint64)
    word_to_line = words.owners
    word_hashes = hash64(hash64(line_to_doc[word_to_line].astype(np.uint64)) + codes)
    word_positions = (
        np.arange(len(codes))
        - words.starts[np.searchsorted(line_to_doc, line_to_doc)][word_to_line]
    )
    trigram_hashes = np.where(
        word_positions > 1,
        hash64(hash64(np.roll(word_hashes, 2)) + np.roll(word_hashes, 1)) + word_hashes,
        word_hashes,
    )
    line_features = [
        *(
            compute_ratio_feature(byte_classes == byte_class, lines)
            for byte_class in range(_N_BYTE_CLASSES)
        ),
        compute_ratio_feature(
            (word_hashes == np.roll(word_hashes, 1)) & (word_positions > 0), words
        ),
        compute_ratio_feature(
            pd.Index(word_to_line.astype(np.uint64) << 32 | codes).duplicated(), words
        ),
        compute_ratio_feature(pd.Index(trigram_hashes).duplicated(), words),
        bucketize_ratio(words.lengths, lengths),
        np.minimum(np.log2(lengths[non_blank_lines]), _PADDING_LEVEL - 1).astype(
            np.uint8
        ),
        byte_classes[non_space_positions[non_space_offsets[non_blank_lines]]],
        byte_classes[non_space_positions[non_space_offsets[non_blank_lines + 1] - 1]],
    ]
    doc_indices = line_to_doc[non_blank_lines]
    chains = RaggedArray(
        np.arange(len(non_blank_lines)),
        np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
    )
    return (
        np.column_stack(line_features),
        chains,
        non_blank_lines - np.searchsorted(line_to_doc, doc_indices),
        lengths[non_blank_lines],
    )


def _add_neighbour_features(
    line_features: np.ndarray, chains: RaggedArray
) -> np.ndarray:
    """Concatenate the features of the previous, current and next line, padding at chain boundaries."""
    prev_features = np.roll(line_features, 1, 0)
    next_features = np.roll(line_features, -1, 0)
    has_lines = chains.lengths > 0
    prev_features[chains.starts[has_lines]] = next_features[
        chains.offsets[1:][has_lines] - 1
    ] = _PADDING_LEVEL
    return np.hstack([prev_features, line_features, next_features])


def _build_crf_features(contexts: np.ndarray) -> Features:
    feature_ids = contexts + np.arange(contexts.shape[1]) * _N_LEVELS
    return Features(
        len(contexts), [(np.ascontiguousarray(feature_ids.T), np.arange(len(contexts)))]
    )
