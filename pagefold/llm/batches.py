"""Flat-array utilities for processing text in vectorised batches of a few megabytes instead of row by row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from pagefold.session import apply_default_settings

BATCH_BYTES = 4 * 2**20
# Fibonacci hashing constant (2^64 divided by the golden ratio): odd, with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(c.encode()[-2:], "big")
    for c in map(chr, range(0x80, 0x3001))
    if c.isspace()
]


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_owners(
        cls, values: np.ndarray, row_ids: np.ndarray, n_rows: int
    ) -> RaggedArray:
        """Group ``values`` by row index, preserving their order within each row."""
        return cls.of_lengths(
            values[np.argsort(row_ids, kind="stable")],
            np.bincount(row_ids, minlength=n_rows),
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Return a zero-copy view of the bytes in an Arrow array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
                offsets[0] : offsets[-1]
            ],
            offsets - offsets[0],
        )

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> RaggedArray:
        """Decode an Arrow string array into rows of Unicode code points."""
        utf32_bytes = cls.of_bytes(texts).values.tobytes().decode().encode("utf-32-le")
        return cls.of_lengths(
            np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, row_ids: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        lengths = self.lengths[row_ids]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.starts[row_ids], lengths)], lengths
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Texts split before each whitespace run, with the resulting segments dictionary-encoded.

    Row ``i`` of ``codes`` holds the segments of text ``i`` as indices into ``distinct``. The encoding is lossless.
    """

    distinct: pa.Array
    codes: RaggedArray

    @classmethod
    def of(
        cls, texts: RaggedArray, max_bytes: int | None = None
    ) -> DictionaryEncodedWords:
        """Split and encode valid UTF-8 texts. Words over ``max_bytes`` are split further at character boundaries."""
        data = texts.values
        is_space = (data == 32) | (data - np.uint8(9) < 5)
        space_starts = np.flatnonzero(is_space[1:] > is_space[:-1]) + 1
        preceding_bytes = (
            data[space_starts - 2].astype(np.uint16) << 8 | data[space_starts - 1]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            space_starts[~np.isin(preceding_bytes, _UNICODE_SPACE_SUFFIXES)]
        ] = is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        if max_bytes and (n_splits := (np.diff(boundaries) - 1) // max_bytes).any():
            split_offsets = (
                np.repeat(boundaries[:-1], n_splits)
                + concat_ranges(1, n_splits) * max_bytes
            )
            while (is_continuation := data[split_offsets] & 0xC0 == 0x80).any():
                split_offsets -= is_continuation
            is_boundary[split_offsets] = True
            boundaries = np.flatnonzero(is_boundary)
        segments = RaggedArray(data, boundaries).to_binary().dictionary_encode()
        codes = RaggedArray(
            segments.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)
        )
        return cls(segments.dictionary.cast(pa.string()), codes)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    changes = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.concatenate([[len(keys[0]) > 0], changes]))


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its run of equal keys."""
    return concat_ranges(0, np.diff(run_starts(keys), append=len(keys)))


def hash64(values: np.ndarray) -> np.ndarray:
    """Compute a fast 64-bit hash of unsigned 64-bit values."""
    product = values * HASH_MULTIPLIER
    product ^= product >> np.uint64(32)
    return np.multiply(product, HASH_MULTIPLIER, out=product)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of each eight-byte sliding window as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array from offsets and values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def bounded_slices(sizes: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices, each with a total size below ``limit`` excluding its last row."""
    starts = run_starts((np.cumsum(sizes) - sizes) // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is already sorted by ``key`` so that no key spans two batches."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_run_start = run_starts(batch[key].to_numpy())[-1]
        pending = batch[last_run_start:]
        if last_run_start:
            yield batch[:last_run_start]
    if pending is not None:
        yield pending


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 with U+FFFD and nulls with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit."""
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], texts: Column, result_type: str
) -> Column:
    """Apply ``func`` to a non-null string or binary column in batches of about ``BATCH_BYTES``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(pc.binary_length(batch).to_numpy()):
                yield func(batch[row_slice])
        # The Python worker outlives the task, and Arrow's memory pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    use_small_batches(SparkSession.active())
    # Spark would inline a deterministic UDF into every filter and projection that references its result.
    return arrow_udf(apply, result_type).asNondeterministic()(texts)
