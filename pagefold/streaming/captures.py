"""Streaming jobs over incoming metadata: captures, versions, availability lines and capture-to-body joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagefold.operators.availability import AVAILABILITY_SCHEMA, availability_lines
from pagefold.operators.captures import CAPTURE_SCHEMA, captures, get_rejected_records
from pagefold.operators.pages import page_sizes
from pagefold.operators.selection import Selection, Sites, filter_sites
from pagefold.operators.skew import skew_join
from pagefold.operators.versions import VERSION_KEY, VERSION_SCHEMA, fold_versions
from pagefold.session import run_concurrently
from pagefold.sinks.incremental import by_day, by_hash
from pagefold.sinks.scratch import cached
from pagefold.sources.schemas import TABLE_SCHEMAS
from pagefold.streaming.job import StreamJob

_PAIRED_CAPTURE_COLUMNS = ("record_id", "content", "url", "captured_at")


class CaptureIngestionJob(StreamJob):
    """Ingests and deduplicates captures, however late a duplicate arrives, and quarantines invalid records."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.captures = self._log_table(
            "captures", CAPTURE_SCHEMA, layout=by_day("captured_at")
        )
        quarantine_schema = (
            f"{TABLE_SCHEMAS['meta_records']}, reason string, bad_value string"
        )
        self.quarantine = self._log_table("quarantine", quarantine_schema)

    def changes(self, meta_records: DataFrame) -> DataFrame:
        return meta_records

    def apply(self, changes: DataFrame, batch_label: str) -> None:
        # Deduplicate against the target table, so no separate streaming state accumulates.
        run_concurrently(
            self.spark,
            lambda: self.captures.append(
                self.captures.unseen(captures(changes), "record_id"), batch_label
            ),
            lambda: self.quarantine.append(get_rejected_records(changes), batch_label),
        )

    def read(self) -> DataFrame:
        return self.captures.read()


class VersionTrackingJob(StreamJob):
    """Maintains the versions table for a selection by running the batch aggregation unchanged on the stream."""

    def __init__(
        self, spark: SparkSession, output_dir: str, selection: Selection
    ) -> None:
        super().__init__(spark, output_dir)
        self.selection = selection
        self.versions = self._keyed_table("versions", VERSION_SCHEMA, VERSION_KEY)

    def changes(self, meta_records: DataFrame) -> DataFrame:
        return fold_versions(self.selection.captures(meta_records))

    def apply(self, changes: DataFrame, batch_label: str) -> None:
        self.versions.upsert(changes, batch_label)

    def read(self) -> DataFrame:
        return self.versions.read()


class AvailabilityTrackingJob(StreamJob):
    """Maintains availability lines for all URLs of the given sites. A late, older capture backdates its line."""

    def __init__(self, spark: SparkSession, output_dir: str, sites: Sites = ()) -> None:
        super().__init__(spark, output_dir)
        self.sites = sites
        self.lines = self._keyed_table(
            "availability", AVAILABILITY_SCHEMA, ["content", "url"]
        )

    def changes(self, meta_records: DataFrame) -> DataFrame:
        return availability_lines(filter_sites(captures(meta_records), self.sites))

    def apply(self, changes: DataFrame, batch_label: str) -> None:
        self.lines.upsert(changes, batch_label)

    def read(self) -> DataFrame:
        return self.lines.read()


class PagePairingJob(StreamJob):
    """Joins captures to their bodies when metadata and content arrive separately, in any order and with any delay.

    A new capture is enriched with its page size, if known. A new body that sets or increases the size
    backfills the stored captures with that content ID. Both lookups read only the matching hash buckets.
    """

    inputs = ("meta_records", "data_records")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        pair_schema = "record_id string, content string, url string, captured_at timestamp, has_page boolean, n_bytes bigint"
        layout = by_hash("content")
        self.pairs = self._keyed_table(
            "pairs", pair_schema, ["record_id", "content"], layout=layout
        )
        self.sizes = self._keyed_table(
            "page_sizes", "content string, n_bytes bigint", ["content"], layout=layout
        )

    def changes(self, meta_records: DataFrame, data_records: DataFrame) -> DataFrame:
        return (
            captures(meta_records)
            .select(*_PAIRED_CAPTURE_COLUMNS)
            .unionByName(page_sizes(data_records), allowMissingColumns=True)
        )

    def apply(self, changes: DataFrame, batch_label: str) -> None:
        with cached(self._in_own_session(changes)) as changes:
            size_updates = changes.filter("record_id IS NULL").select(
                "content", "n_bytes"
            )
            self.sizes.upsert(size_updates, batch_label)
            new_captures = changes.filter("record_id IS NOT NULL").select(
                *_PAIRED_CAPTURE_COLUMNS
            )
            new_pairs = skew_join(
                new_captures,
                self.sizes.read(new_captures.select("content").distinct()),
                "content",
                "left",
            )
            existing_pairs = self.pairs.read(size_updates.select("content")).selectExpr(
                *_PAIRED_CAPTURE_COLUMNS, "n_bytes AS held_bytes"
            )
            backfilled_pairs = skew_join(
                existing_pairs, size_updates, "content"
            ).filter("held_bytes IS DISTINCT FROM n_bytes")
            updates = new_pairs.unionByName(
                backfilled_pairs.drop("held_bytes")
            ).distinct()
            self.pairs.upsert(
                updates.selectExpr("*", "n_bytes IS NOT NULL AS has_page"), batch_label
            )

    def read(self) -> DataFrame:
        return self.pairs.read()
