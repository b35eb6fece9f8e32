"""Pack tokenised examples into training sequences under three capacity constraints.

Each sequence has limits on tokens, segments and loss tokens, which makes this a vector bin packing problem.
The dot-product heuristic (Panigrahy et al., 2011) fills one sequence at a time, always adding the example
whose demands best match the remaining capacity in all three dimensions.

Each task packs its own partition in bounded pools, so there is no shuffle and no key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import accumulate, chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, transform, zip_with
from pyspark.sql.pandas.types import from_arrow_schema

from pagefold.functions.binding import let
from pagefold.llm.batches import bounded_slices, use_small_batches, sanitize_utf8
from pagefold.llm.bpe import ID_BYTES, Tokenizer

Encoder = Callable[[pa.Array], pa.Array]

_SEGMENT_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "loss_mask": pa.binary(),
        "segments": pa.list_(_SEGMENT_TYPE),
    }
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class _Segment(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes
    loss_mask: bytes


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 2048,
    encode: Encoder | None = None,
) -> DataFrame:
    """Pack examples into one row per sequence: ``sequence_id``, unpadded ``ids`` and ``loss_mask``, and ``segments``.

    Each example has a ``doc_id``, ``ids`` in the ``bpe.encode`` format, and a binary ``loss_mask`` with a zero byte
    for each token excluded from the loss. Tokens past the end of the mask (all tokens if it is null) count towards
    the loss. An example is split only if it exceeds a limit on its own. Each segment records its source ``doc_id``,
    that document's token count (``doc_tokens``), its ``start`` and ``length`` there, and its ``offset`` in the sequence.

    Examples with null or empty ``ids`` are dropped, duplicate rows are each packed, ties go to the earlier row, and other
    columns are ignored. Segments are packed ``pool_size`` at a time, so the output depends on the partitioning.

    If ``encode`` is given, examples need a non-null ``text`` column instead of ``ids``. Encoding and packing run in
    the same Python worker, so each task needs memory for one worker instead of two.
    """
    use_small_batches(examples.sparkSession)
    content_expr = "text" if encode else "nvl(ids, X'')"
    rows = examples.selectExpr(
        "bigint(doc_id)", content_expr, "nvl(loss_mask, X'')", "spark_partition_id()"
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_partition(
            np.array(astuple(limits)),
            pool_size,
            _encode_batches(encode, batches) if encode else batches,
        )

    return rows.mapInArrow(pack, from_arrow_schema(_SEQUENCE_SCHEMA))


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenise each text (null as empty), append ``eos_id`` and call ``pack_examples``. All tokens count towards the loss."""

    def encode(texts: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(
            tokenizer.encode_batch(texts), eos_id.to_bytes(ID_BYTES, "little"), b""
        )

    texts = documents.select(
        "doc_id", sanitize_utf8("text").alias("text"), lit(b"").alias("loss_mask")
    )
    return pack_examples(texts, limits, encode=encode)


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with its ``sequence_id`` and its slice of ``ids``."""

    def add_segment_ids(ids):
        id_slices = transform(
            "segments",
            lambda segment: ids.substr(
                segment["offset"] * ID_BYTES + 1, segment["length"] * ID_BYTES
            ),
        )
        return zip_with(
            "segments",
            id_slices,
            lambda segment, token_ids: segment.withField("ids", token_ids),
        )

    return sequences.select("sequence_id", inline(let(col("ids"), add_segment_ids)))


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Pack items (the columns of ``demands``) into bins, weighting each dimension by its mean normalised demand."""
    normalised_demands = demands / capacity[:, None]
    weighted_demands = (
        normalised_demands * (normalised_demands.mean(1) / capacity)[:, None]
    )
    demands, bins, n_remaining = demands.copy(), [], demands.shape[1]
    while n_remaining:
        remaining_capacity, items = capacity.copy(), []
        while (fits := (demands <= remaining_capacity[:, None]).all(0)).any():
            items.append(int((remaining_capacity @ weighted_demands * fits).argmax()))
            remaining_capacity -= demands[:, items[-1]]
            demands[:, items[-1]] = capacity + 1
        bins.append(items)
        n_remaining -= len(items)
    return bins


def _encode_batches(
    encode: Encoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each batch's texts with token IDs, encoding a few megabytes at a time."""
    for batch in batches:
        for row_slice in bounded_slices(pc.binary_length(batch["text"]).to_numpy()):
            yield batch[row_slice].set_column(
                1, "ids", encode(batch["text"][row_slice])
            )


def _pack_partition(
    capacity: np.ndarray, pool_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack one partition. The last column is the partition ID, which forms the upper bits of each sequence ID."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    if (first_row := next(rows, None)) is None:
        return
    segments = (
        segment
        for *example, _ in chain([first_row], rows)
        for segment in _split_example(*example, capacity)
    )
    sequence_ids, pool = count(first_row[-1] << 32), list(islice(segments, pool_size))
    while pool:
        demands = [
            (
                len(segment.loss_mask),
                1,
                len(segment.loss_mask) - segment.loss_mask.count(0),
            )
            for segment in pool
        ]
        sequences = [
            [pool[item] for item in items]
            for items in pack_bins(np.array(demands).T.copy(), capacity)
        ]
        pool = list(islice(segments, pool_size))
        if pool:
            # The last sequence may be underfilled, so carry its segments over to the next pool.
            pool += sequences.pop()
        yield pa.RecordBatch.from_pylist(
            [_build_sequence(next(sequence_ids), sequence) for sequence in sequences],
            _SEQUENCE_SCHEMA,
        )


def _split_example(
    doc_id: int | None, ids: bytes, loss_mask: bytes, capacity: np.ndarray
) -> Iterator[_Segment]:
    """Split an example into the longest segments that each fit in one sequence."""
    max_tokens, _, max_loss_tokens = capacity.tolist()
    n_tokens, start = len(ids) // ID_BYTES, 0
    loss_mask = loss_mask[:n_tokens].ljust(n_tokens, b"\1")
    while start < n_tokens:
        mask = loss_mask[start : start + max_tokens]
        if len(mask) - mask.count(0) > max_loss_tokens:
            mask = mask[
                : np.flatnonzero(np.frombuffer(mask, np.uint8))[max_loss_tokens]
            ]
        yield _Segment(
            doc_id,
            start,
            n_tokens,
            ids[start * ID_BYTES : (start + len(mask)) * ID_BYTES],
            mask,
        )
        start += len(mask)


def _build_sequence(sequence_id: int, segments: list[_Segment]) -> dict:
    lengths = [len(segment.loss_mask) for segment in segments]
    layout = zip(segments, lengths, accumulate(lengths, initial=0))
    return {
        "sequence_id": sequence_id,
        "ids": b"".join(segment.ids for segment in segments),
        "loss_mask": b"".join(segment.loss_mask for segment in segments),
        "segments": [
            (segment.doc_id, segment.start, length, segment.doc_tokens, offset)
            for segment, length, offset in layout
        ],
    }
