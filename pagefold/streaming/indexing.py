"""Streaming jobs that update a run's outputs: search documents from new bodies and events from new replies."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, desc, expr

from pagefold.functions.html import extract_header_fields
from pagefold.operators.documents import (
    CAPTURE_ARRAY_COLUMNS,
    DOCUMENT_SCHEMA,
    fragment_documents,
    get_latest_documents,
)
from pagefold.operators.events import EVENT_SCHEMA, build_event_columns, event_date
from pagefold.operators.pages import (
    select_best_copies,
    copy_rank,
    decode,
    html_fragment_list,
)
from pagefold.operators.replies import parse_replies
from pagefold.operators.skew import top_per_group
from pagefold.operators.versions import join_content_attributes, build_history_entries
from pagefold.plans.run import Run
from pagefold.sinks.incremental import LogTable, by_hash
from pagefold.sinks.scratch import cached, new_scratch_path
from pagefold.sinks.tables import large_array_options
from pagefold.streaming.job import StreamJob


class SearchIndexing(StreamJob):
    """Indexes incoming bodies for a run's static captures. A better copy replaces all documents for its content ID."""

    inputs = ("data_records",)

    def __init__(self, run: Run, output_dir: str) -> None:
        super().__init__(run.spark, output_dir)
        self.run = run
        copy_schema = "content string, size int, digest string, payload binary"
        self.copies = self._log_table(
            "indexed_copies", copy_schema, layout=by_hash("content")
        )
        options = large_array_options(CAPTURE_ARRAY_COLUMNS)
        self.documents = self._keyed_table(
            "documents", DOCUMENT_SCHEMA, ["page_downl_id"], options=options
        )

    def changes(self, data_records: DataFrame) -> DataFrame:
        return data_records

    def apply(self, changes: DataFrame, batch_label: str) -> None:
        with cached(select_best_copies(changes)) as new_copies:
            versions = self._latest_versions.read(near=new_copies)
            better_copies = self.copies.append(
                self._improvements(new_copies.join(versions, "content", "left_semi")),
                batch_label,
            )
        html = col("html")
        attributes = extract_header_fields(html) | {
            "fragments": html_fragment_list(html)
        }
        parsed = join_content_attributes(
            versions.join(better_copies, "content", "left_semi"),
            decode(better_copies),
            "has_page",
            attributes,
        )
        with cached(
            parsed.withColumn("n_fragments", array_size("fragments"))
        ) as parsed:
            documents = fragment_documents(
                parsed, self._entries.read(near=better_copies)
            )
            # Add tombstones so that old documents are deleted even if the better copy has no text.
            updates = documents.unionByName(
                better_copies.selectExpr("content AS page_downl_id"),
                allowMissingColumns=True,
            )
            self.documents.upsert(updates, batch_label, delete_if="id IS NULL")

    def read(self) -> DataFrame:
        return get_latest_documents(self.documents.read())

    def _improvements(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that outrank every indexed copy with the same content ID.

        Comparing size and digest is almost always enough. Stored payloads are read only to break ties,
        from the buckets that contain a different copy of the same size.
        """
        candidates = candidates.selectExpr(
            "*", "octet_length(payload) AS size", "sha2(payload, 256) AS digest"
        )
        indexed_copies = self.copies.read(near=candidates).selectExpr(
            "content", "struct(size, digest) AS held"
        )
        joined = candidates.drop("payload").join(indexed_copies, "content")
        ties = joined.filter("held.size = size AND held.digest != digest")
        indexed_payloads = self.copies.read(near=ties).selectExpr(
            "content", "payload AS rival"
        )
        smaller_or_duplicate = joined.filter("held.size > size OR held.digest = digest")
        outranked = candidates.join(indexed_payloads, "content").filter(
            copy_rank("rival") < copy_rank("payload")
        )
        return candidates.join(
            smaller_or_duplicate.select("content").union(outranked.select("content")),
            "content",
            "left_anti",
        )

    @cached_property
    def _latest_versions(self) -> LogTable:
        return _build_content_lookup(
            top_per_group(self.run.versions(), ["content"], [desc("window_from")], 1)
        )

    @cached_property
    def _entries(self) -> LogTable:
        return _build_content_lookup(build_history_entries(self.run.captures))


class EventTracking(StreamJob):
    """Maintains a run's events as replies arrive. The latest reply for a page updates or deletes its events."""

    inputs = ("fragment_replies",)

    def __init__(self, run: Run, output_dir: str) -> None:
        super().__init__(run.spark, output_dir)
        self.run = run
        self.events = self._keyed_table(
            "events", EVENT_SCHEMA, ["content", "window_from"]
        )

    def changes(self, fragment_replies: DataFrame) -> DataFrame:
        replies = parse_replies(fragment_replies.filter("content IS NOT NULL"), "date")
        dated_replies = replies.withColumn(
            "event_date", event_date(col("objects.date"))
        )
        return dated_replies.groupBy("content").agg(
            expr("max_by(event_date, reply_id) AS event_date")
        )

    def apply(self, changes: DataFrame, batch_label: str) -> None:
        with cached(changes):
            # The micro-batch must be fully consumed, and the join alone may skip rows that cannot match.
            changes.count()
            events = build_event_columns(
                self._titled_versions.read(near=changes).join(changes, "content")
            )
            self.events.upsert(events, batch_label, delete_if="event_date IS NULL")

    def read(self) -> DataFrame:
        return self.events.read()

    @cached_property
    def _titled_versions(self) -> LogTable:
        titled_versions = self.run.with_titles(self.run.versions()).filter(
            "page_title IS NOT NULL"
        )
        return _build_content_lookup(
            titled_versions.select("window_from", "content", "url", "page_title")
        )


def _build_content_lookup(df: DataFrame) -> LogTable:
    """Write static rows to a scratch table bucketed by content ID, so each batch reads only the buckets it needs."""
    spark = df.sparkSession
    table = LogTable(
        spark,
        new_scratch_path(spark, "lookup"),
        df.schema.toDDL(),
        layout=by_hash("content"),
    )
    table.append(df, "all")
    return table
