"""Validate JSON lines of late-arriving metadata and merge them into a stored version table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StringType, StructField, StructType

from pagefold.functions.binding import with_column_once
from pagefold.functions.strict_json import matches_schema, parse_strict_json
from pagefold.operators.captures import CAPTURE_ORDER, parse_captures, is_capture
from pagefold.operators.skew import mark_first
from pagefold.sinks.incremental import KeyedTable, LogTable, by_hash
from pagefold.sources.records import unpack_metadata
from pagefold.sources.schemas import METADATA_FIELDS

LINE_SCHEMA = StructType(
    [
        StructField("record_id", StringType()),
        StructField("kind", StringType()),
        StructField(
            "metadata",
            StructType([StructField(field, StringType()) for field in METADATA_FIELDS]),
        ),
    ]
)

_LINE_COLUMNS = ("line_id", "delivery_no", "line")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a raw record and assign a validation ``status``.

    The status is the first match among ``blank``, ``malformed``, ``skipped`` (not metadata),
    ``invalid`` (not a capture), ``repeat`` (duplicate of an earlier accepted line) and ``accepted``.
    """
    record = when(
        matches_schema("json", LINE_SCHEMA), col("json").try_cast(LINE_SCHEMA)
    )
    parsed = with_column_once(
        lines.withColumn("json", parse_strict_json(col("line"))), "record", record
    )
    envelopes = parsed.select(*_LINE_COLUMNS, "record.*")
    records = unpack_metadata(envelopes, *_LINE_COLUMNS).withColumn(
        "is_capture", is_capture()
    )
    status = """
        CASE WHEN coalesce(trim(line), '') = '' THEN 'blank'
             WHEN coalesce(record_id, '') = '' THEN 'malformed'
             WHEN kind IS DISTINCT FROM 'metadata' THEN 'skipped'
             WHEN is_capture IS NOT TRUE THEN 'invalid'
             WHEN NOT is_first THEN 'repeat'
             ELSE 'accepted'
        END AS status"""
    flagged_records = mark_first(
        records, ["record_id", "is_capture"], "line_id", "is_first"
    )
    return flagged_records.selectExpr("* EXCEPT (is_capture, is_first)", status)


def get_accepted_captures(validated_lines: DataFrame) -> DataFrame:
    """Parse accepted lines into typed captures, keeping their line ID and delivery number."""
    return parse_captures(
        validated_lines.filter("status = 'accepted'"), "line_id", "delivery_no"
    )


def get_line_statuses(validated_lines: DataFrame) -> DataFrame:
    """Return each line's status, with the main capture columns populated for accepted lines."""
    capture_columns = ("record_id", "content", "url", "site", "captured_at", "active")
    return parse_captures(validated_lines, "line_id", "status").selectExpr(
        "line_id",
        "status",
        *(
            f"IF(status = 'accepted', {column}, NULL) AS {column}"
            for column in capture_columns
        ),
    )


class VersionStore:
    """A table with one row per content, updated incrementally with late-arriving captures.

    A merge appends new records to a log, then aggregates only those records into the affected rows.
    Both steps are idempotent per delivery label, so an interrupted merge is safe to retry.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        last_ddl = "captured_at timestamp, crawl_session string, record_id string, url string, active boolean"
        self.records = LogTable(
            spark,
            f"{base_dir}/records",
            f"content string, {last_ddl}",
            layout=by_hash("record_id"),
        )
        self.versions = KeyedTable(
            spark,
            f"{base_dir}/versions",
            f"content string, n_captures bigint, n_added bigint, first_captured timestamp, last struct<{last_ddl}>",
            ["content"],
            layout=by_hash("content"),
        )

    def load(self, captures: DataFrame) -> None:
        """Load the initial captures from the archive, unless they are already loaded."""
        self._merge(captures, "archive", is_delivery=False)

    def merge_delivery(self, captures: DataFrame, delivery_no: int) -> None:
        """Merge a delivery idempotently, skipping records that are already stored."""
        self._merge(captures, f"delivery-{delivery_no}", is_delivery=True)

    def read(self) -> DataFrame:
        """Return the current versions with their delivery ``outcome``: unchanged, inserted or updated."""
        return self.versions.read().selectExpr(
            "content",
            "n_captures",
            "n_added",
            "first_captured",
            "last.captured_at AS last_captured",
            "last.url",
            "last.active",
            "CASE n_added WHEN 0 THEN 'unchanged' WHEN n_captures THEN 'inserted' ELSE 'updated' END AS outcome",
        )

    def _merge(self, captures: DataFrame, label: str, is_delivery: bool) -> None:
        if self.versions.has(label):
            return
        new_records = self.records.append(
            self.records.unseen(captures, "record_id"), label
        )
        updates = new_records.selectExpr(
            "content",
            "1L AS n_captures",
            f"{int(is_delivery)}L AS n_added",
            "captured_at AS first_captured",
            f"struct({', '.join(CAPTURE_ORDER)}, url, active) AS last",
        )
        existing_versions = self.versions.read(
            matching=new_records.select("content").distinct()
        )
        merged = (
            updates.unionByName(existing_versions)
            .groupBy("content")
            .agg(
                expr("sum(n_captures) AS n_captures"),
                expr("sum(n_added) AS n_added"),
                expr("min(first_captured) AS first_captured"),
                expr("max(last) AS last"),
            )
        )
        self.versions.upsert(merged, label)
