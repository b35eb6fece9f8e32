"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code fuzzy hashing to generate candidates.

Texts are read once and never shuffled. Only distinct fingerprints are joined, so exact duplicates add no cost.
There are no false negatives: fingerprints within the maximum Hamming distance always share a bucket key, and
oversized buckets are split in a way that keeps close pairs together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, expr

from pagefold.llm.batches import list_array, map_texts, rebatch_by_key
from pagefold.llm.corpus import select_documents, text_bytes, text_sha256
from pagefold.llm.golay import MAX_DISTANCE, fuzzy_keys
from pagefold.operators.graph import connected_components
from pagefold.operators.skew import skew_join
from pagefold.sinks.scratch import materialize, materialize_counted

SEED = 42
# Spark would size these tasks by the input fingerprints, but the exploded keys are a hundred times larger.
_FINGERPRINTS_PER_TASK = 2**17
# Up to 256 KiB of text, extended to the next word boundary.
_TEXT_CHUNK = re.compile(rb"(?s).{1,262144}\S*")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_sha256`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest ``doc_id`` in the connected component, and is null only if all its ids are null. That document
    is marked ``kept``, with ties on the id broken by text digest. Null texts and texts without words have
    fingerprint 0, duplicate rows get the same result, and extra columns are ignored.
    """
    fingerprint = simhash(text_bytes(), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select("doc_id", text_sha256(), fingerprint), "fingerprints"
    )
    edges = build_similarity_edges(
        fingerprints.select("fingerprint"), max_distance, bucket_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = skew_join(fingerprints, components, "fingerprint", "left").selectExpr(
        "coalesce(component, fingerprint) AS component",
        "fingerprint",
        "struct(doc_id IS NULL AS nameless, doc_id, text_sha256) AS document",
    )
    representatives = members.groupBy("component").agg(F.min("document").alias("first"))
    return skew_join(members, representatives, "component").selectExpr(
        "document.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "document = first AS kept",
        "document.text_sha256",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by ``find_near_duplicates``."""
    return select_documents(
        documents,
        find_near_duplicates(documents, shingle_words, max_distance).filter("kept"),
    )


def simhash(data: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of UTF-8 bytes as a signed long: the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A to Z are lowercased. A shingle is ``shingle_words`` words joined by
    spaces, or all the words of a shorter text.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()),
            pa.int64(),
        )

    return map_texts(fingerprint_batch, data, "long")


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Return ``source``, ``target`` edges with the same connected components as the graph of all close pairs.

    Fingerprints are sorted into buckets of at most ``bucket_size`` by key, and each candidate pair is
    verified. Each task emits one edge per connected fingerprint rather than one per pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or bucket_size < 2**MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be 0 to {MAX_DISTANCE}, and bucket_size at least {2**MAX_DISTANCE}"
        )

    def compute_bucket_keys(values: pa.Array) -> pa.Array:
        keys = fuzzy_keys(values.to_numpy())
        return list_array(keys.offsets, keys.values)

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "key"):
            yield _build_star_edges(
                *_find_close_pairs(
                    batch["key"].to_numpy(),
                    batch["fingerprint"].to_numpy(),
                    max_distance,
                )
            )

    keys = arrow_udf(compute_bucket_keys, "array<long>")("fingerprint")
    distinct, n_distinct = materialize_counted(fingerprints.distinct(), "distinct")
    n_tasks = max(
        n_distinct // _FINGERPRINTS_PER_TASK,
        distinct.sparkSession.sparkContext.defaultParallelism,
    )
    keyed = distinct.repartition(n_tasks, "fingerprint").select(
        "fingerprint", explode(keys).alias("key")
    )
    buckets = _split_oversized_buckets(keyed, max_distance + 1, bucket_size)
    return (
        buckets.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(emit_edges, "source long, target long")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text, one chunk at a time."""
    words, n_words = [], 0
    for chunk in _TEXT_CHUNK.finditer(text):
        new_words = chunk[0].lower().split()
        words, n_words = words[
            max(len(words) - size + 1, 0) :
        ] + new_words, n_words + len(new_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if 0 < n_words < size:
        yield iter([b" ".join(words)])


def _split_oversized_buckets(
    keyed: DataFrame, n_bands: int, bucket_size: int
) -> DataFrame:
    """Split oversized buckets by assigning each fingerprint several sub-keys, until none exceeds ``bucket_size``.

    The bits that vary within a bucket are assigned round-robin to ``n_bands`` bands, one more than the maximum
    distance, so two close fingerprints match in at least one band. Each iteration leaves fewer varying bits.
    """
    varying_bits = "filter(sequence(0, 63), bit -> bit_get(varying, bit) = 1)"
    band_bits = f"filter({varying_bits}, (bit, n) -> n % {n_bands} = part)"
    mask = f"aggregate({band_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    sub_keys = "explode(transform(masks, (mask, part) -> xxhash64(key, part, fingerprint & mask))) AS key"
    within_limit = []
    while True:
        oversized, n_oversized = materialize_counted(
            keyed.groupBy("key")
            .agg(
                expr("count(*) AS size"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(col("size") > bucket_size)
            .selectExpr(
                "key", f"transform(sequence(0, {n_bands - 1}), part -> {mask}) AS masks"
            ),
            "crowded",
        )
        if not n_oversized:
            return reduce(DataFrame.unionByName, within_limit, keyed)
        within_limit.append(skew_join(keyed, oversized, "key", "left_anti"))
        keyed = materialize(
            skew_join(keyed, oversized, "key").selectExpr("fingerprint", sub_keys),
            "keys",
        )


def _find_close_pairs(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint pairs that share a key and are within ``max_distance``. Input must be sorted by key."""
    bits = fingerprints.view(np.uint64)
    bucket_ends = np.searchsorted(keys, keys, "right")
    rows, offset, pairs = np.arange(len(keys)), 0, []
    while len(rows):
        offset += 1
        rows = rows[rows + offset < bucket_ends[rows]]
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        pairs.append([fingerprints[matches], fingerprints[matches + offset]])
    return tuple(np.hstack(pairs))


def _build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each node in the given pairs to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(0), edges.min(0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"source": nodes[is_non_root], "target": nodes[roots[is_non_root]]}
    )
