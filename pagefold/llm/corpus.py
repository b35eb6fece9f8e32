"""Helpers for reading a corpus and selecting documents from it.

A document is a row with a ``doc_id`` and a ``text``. IDs need not be unique: rows that match on both columns
are duplicates of one document, while rows that share only the ID are different documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, struct, to_json

from pagefold.operators.skew import top_per_group
from pagefold.session import configure
from pagefold.sinks.tables import table_path


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name`` in ``directory``."""
    return configure(spark).read.parquet(table_path(directory, name))


def text_bytes() -> Column:
    """Return the raw bytes of ``text``, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def text_sha256() -> Column:
    """Return the SHA-256 digest of ``text``, which together with ``doc_id`` identifies a document."""
    return sha2(text_bytes(), 256).alias("text_sha256")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given fold, based on the CRC-32 of its ID. False for a null ID."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def select_documents(documents: DataFrame, selection: DataFrame) -> DataFrame:
    """Return one full row for each document that matches ``selection`` on ``doc_id`` and ``text_sha256``.

    Texts are shuffled once, after map-side deduplication.
    """
    keyed_rows = documents.select(
        struct("doc_id", text_sha256()).alias("key"), struct("*").alias("row")
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    selected_keys = selection.select(struct("doc_id", "text_sha256").alias("key"))
    return (
        top_per_group(keyed_rows, ["key"], [tiebreaker], 1)
        .join(selected_keys, "key", "left_semi")
        .select("row.*")
    )
