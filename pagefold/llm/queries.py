"""Queries that run each operator on a full table in a data folder, replacing large outputs with digests."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from pagefold.llm.bpe import ID_BYTES, Tokenizer, decode, encode
from pagefold.llm.corpus import in_fold, read_table
from pagefold.llm.exact_dedup import find_exact_duplicates
from pagefold.llm.inner_products import quantize, top_inner_products
from pagefold.llm.language import identify_language, train_language_model
from pagefold.llm.packing import pack_documents, explode_segments
from pagefold.llm.pii import default_detector, detect_pii
from pagefold.llm.quality import score_quality, train_quality_model
from pagefold.llm.simhash import find_near_duplicates
from pagefold.llm.substring_dedup import remove_repeated_passages

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
MIN_QUALITY = 0.3

# DuckDB reference implementations of two of the queries, used in tests.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


@cache
def standard_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load ``TOKENIZER_FILE`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language spans with a model trained on 75% of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    prediction = identify_language(
        "text", train_language_model(documents.filter(~held_out))
    )
    predictions_df = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.spans"
    )


def find_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, with vectors quantized to steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the packed 2048-token training sequences."""
    return build_packed_segments(
        read_table(spark, folder, "documents"), tokenizer_folder
    ).drop("ids")


def build_packed_segments(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents and return each segment's token ``ids``, their checksum, and its position in the sequences."""
    segments = explode_segments(
        pack_documents(documents, standard_tokenizer(tokenizer_folder), END_OF_DOCUMENT)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the format-validated ones."""
    findings = detect_pii("text", default_detector()).alias("findings")
    validated = F.filter("findings", lambda finding: finding["certain"])

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_validated(kind: str) -> Column:
        return (
            size(F.filter(validated, lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    findings_df = read_table(spark, folder, "documents").select("doc_id", findings)
    return findings_df.select(
        "doc_id",
        *map(count_validated, ("email", "ip", "card", "phone")),
        sha2(format_spans(validated), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = standard_tokenizer(tokenizer_folder)
    encoded_df = read_table(spark, folder, "documents").select(
        "doc_id", encode("text", tokenizer).alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        expr(f"length(ids) div {ID_BYTES} AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(decode("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 100+ bytes seen earlier in the corpus; return per-document counts and a digest of the rest."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents"), length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    model = train_quality_model(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    score = score_quality("text", model)["score"]
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component (Hamming distance <= 3)."""
    groups = find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id of the document to keep."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))
