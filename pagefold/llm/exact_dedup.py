"""Exact deduplication by comparing manifests of content-defined chunks.

Content-defined chunking splits identical passages into identical chunks regardless of their offset.
Each distinct chunk gets an ID that is verified against its bytes, and a text's manifest (the ``recipe`` column)
is the ordered list of its chunk IDs. Two texts are equal if and only if their manifests are equal.

Chunk bytes are shuffled once for verification, after map-side deduplication. Full texts are
never shuffled, and all later stages move only a few bytes per chunk.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from pagefold.functions.binding import let
from pagefold.llm.batches import RaggedArray, sliding_uint64_view, map_texts, hash64
from pagefold.llm.corpus import select_documents, text_bytes, text_sha256
from pagefold.operators.skew import skew_join
from pagefold.sinks.scratch import materialize

CHUNK_BYTES = 2048
_POSITIONS_PER_BATCH = 2**15


def find_exact_duplicates(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES, digest_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Rows with byte-identical ``text`` form a duplicate group, with null treated as empty. ``keep_id`` is the
    group's largest ``doc_id``, and is null only if all its IDs are null. Duplicate rows each count towards
    ``group_size`` and get the same result. Other columns are ignored. ``chunk_bytes`` and ``digest_bits``
    are passed to ``build_chunk_manifests`` and do not affect the result.
    """
    manifests = materialize(
        build_chunk_manifests(documents, chunk_bytes, digest_bits), "recipes"
    )
    groups = manifests.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")
    )
    return (
        skew_join(manifests, groups, "recipe")
        .withColumn("repeat", explode(sequence(lit(1), "n_rows")))
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, returning the full row that ``find_exact_duplicates`` keeps for each group."""
    return select_documents(documents, find_exact_duplicates(documents).filter("kept"))


def build_chunk_manifests(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES, digest_bits: int = 64
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_sha256``, manifest (``recipe``) and per-partition row count (``n_rows``)."""
    ordered_chunks = array_sort(collect_set(struct("position", "chunk_id")))
    return (
        chunk_documents(documents, chunk_bytes, digest_bits)
        .groupBy("part", "doc_id", "text_sha256")
        .agg(
            ordered_chunks["chunk_id"].alias("recipe"),
            expr("count_if(position = 0) AS n_rows"),
        )
        .drop("part")
    )


def chunk_documents(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES, digest_bits: int = 64
) -> DataFrame:
    """Split each text into one row per ``chunk``, with its ``position`` and verified ``chunk_id``.

    Chunks are about ``chunk_bytes`` bytes long, and an empty text yields one empty chunk. A chunk ID is a hash
    of ``digest_bits`` bits plus a ``variant`` index that resolves hash collisions. The distinct pairs of
    ``chunk_id`` and ``chunk`` form a chunk store from which any text can be rebuilt using its manifest.
    """
    with_boundaries = documents.select(
        spark_partition_id().alias("part"),
        "doc_id",
        text_sha256(),
        text_bytes().alias("bytes"),
        _find_chunk_boundaries(text_bytes(), chunk_bytes).alias("cuts"),
    )
    boundaries = col("cuts")
    ends = F.slice(boundaries, 2, size(boundaries))
    chunk_array = let(
        col("bytes"),
        lambda text: transform(
            ends, lambda end, i: text.substr(boundaries[i] + 1, end - boundaries[i])
        ),
    )
    chunks = with_boundaries.select(
        "part",
        "doc_id",
        "text_sha256",
        posexplode(chunk_array).alias("position", "chunk"),
    )
    chunks = chunks.withColumn(
        "digest", shiftrightunsigned(xxhash64("chunk"), 64 - digest_bits)
    )
    collisions = (
        chunks.groupBy("digest")
        .agg(array_sort(collect_set("chunk")).alias("variants"))
        .filter("size(variants) > 1")
        .select("digest", posexplode("variants").alias("variant", "chunk"))
    )
    # Materialize the small collisions table so Spark knows its size and can broadcast it instead of reshuffling the chunks.
    verified = chunks.join(
        materialize(collisions.hint("rebalance"), "collisions"),
        ["digest", "chunk"],
        "left",
    )
    chunk_id = expr("struct(digest, coalesce(variant, 0) AS variant) AS chunk_id")
    return verified.select(
        "part", "doc_id", "text_sha256", "position", chunk_id, "chunk"
    )


def _find_chunk_boundaries(data: Column, chunk_bytes: int) -> Column:
    """Return 0 and each chunk's end offset, splitting after 8-byte windows with a low hash, subject to chunk size limits."""
    min_size = max(chunk_bytes // 4, 8)
    max_size = max(chunk_bytes * 4, 8)
    hash_threshold = np.uint64((2**64 - 1) // max(chunk_bytes - min_size, 1))

    def find_batch_boundaries(batch: pa.Array) -> pa.Array:
        texts = RaggedArray.of_bytes(batch)
        windows, candidates = sliding_uint64_view(texts.values), []
        for offset in range(0, len(windows), _POSITIONS_PER_BATCH):
            candidates += (
                np.flatnonzero(
                    hash64(windows[offset : offset + _POSITIONS_PER_BATCH])
                    <= hash_threshold
                )
                + offset
                + 8
            ).tolist()
        candidates.append(len(texts.values) + min_size)

        def find_text_boundaries(start: int, end: int) -> list[int]:
            boundaries, position = [0], start
            while position < end or len(boundaries) == 1:
                position = min(
                    candidates[bisect_left(candidates, position + min_size)],
                    position + max_size,
                    end,
                )
                boundaries.append(position - start)
            return boundaries

        return pa.array(
            map(
                find_text_boundaries, texts.starts.tolist(), texts.offsets[1:].tolist()
            ),
            pa.list_(pa.int32()),
        )

    return map_texts(find_batch_boundaries, data, "array<int>")
