"""Archive records in envelope format: an id, a kind, and either a metadata map or a payload.

Container dumps and deliveries use this schema. Unpacking flattens the records into rows of the two archive
tables, whose top-level columns allow column pruning and predicate pushdown in later scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagefold.sources.schemas import METADATA_FIELDS

ENVELOPE_SCHEMA = (
    "record_id string, kind string, metadata map<string, string>, payload binary"
)


def read_containers(
    spark: SparkSession, path: str, file_format: str = "orc"
) -> DataFrame:
    """Read records from ORC, Parquet or JSON Lines container files. Spark splits large files across tasks."""
    return spark.read.load(path, file_format, ENVELOPE_SCHEMA, recursiveFileLookup=True)


def unpack_metadata(envelopes: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten every record into a ``meta_records`` row; missing metadata keys become null."""
    fields = (f"metadata['{field}'] AS {field}" for field in METADATA_FIELDS)
    return envelopes.selectExpr("record_id", "kind", *fields, *extra_columns)


def unpack_data(envelopes: DataFrame) -> DataFrame:
    """Project every record onto the ``data_records`` schema."""
    return envelopes.select("record_id", "kind", "payload")
