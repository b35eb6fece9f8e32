"""Incrementally update a persisted search index with late-arriving metadata."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pagefold.archive import SiteChoice
from pagefold.operators.captures import CAPTURE_SCHEMA
from pagefold.operators.documents import get_latest_documents
from pagefold.operators.selection import STANDARD_DATES, Dates
from pagefold.operators.skew import skew_join
from pagefold.plans.indexing import document_table
from pagefold.plans.landing import delivered_captures, ingest_delivery_lines
from pagefold.plans.run import Run
from pagefold.sinks.incremental import LogTable, by_hash
from pagefold.sinks.scratch import materialize, new_scratch_path

# Captures are append-only, so a document has changed if and only if one of these fields has.
_STATE_STRUCT_SQL = "struct(window_from, page_downl_id, n_captures)"


class DeliveryIndex:
    """A run's persisted search index, stored with the captures needed to reindex individual content IDs.

    Writes are idempotent: each is labelled with its delivery and applied once, so any step is safe to rerun.
    """

    def __init__(self, run: Run, folder: str) -> None:
        self.run = run
        self.captures = LogTable(
            run.spark, f"{folder}/captures", CAPTURE_SCHEMA, layout=by_hash("content")
        )
        self.record_ids = LogTable(
            run.spark,
            f"{folder}/record_ids",
            "record_id string",
            layout=by_hash("record_id"),
        )
        self.documents = document_table(
            run.spark, f"{folder}/documents", "page_downl_id", "n_captures bigint"
        )
        state_schema = (
            "struct<window_from: date, page_downl_id: string, n_captures: bigint>"
        )
        self.start = LogTable(
            run.spark, f"{folder}/start", f"id string, at_start {state_schema}"
        )

    def load(self) -> None:
        """Store and index the archive's captures as the initial load, unless already done."""
        self._add(self.run.archive.captures(), "archive")
        self.start.append(
            get_latest_documents(self.documents.read()).selectExpr(
                "id", f"{_STATE_STRUCT_SQL} AS at_start"
            ),
            "archive",
        )

    def deliver(self, captures_df: DataFrame, delivery_no: int) -> None:
        """Append captures with new record IDs and rebuild the documents for the affected content IDs."""
        new_ids_df = self.record_ids.unseen(captures_df, "record_id")
        self._add(
            captures_df.join(new_ids_df, "record_id", "left_semi"),
            f"delivery-{delivery_no}",
        )

    def read(self) -> DataFrame:
        """Return the current documents with all fields, plus their change status since the load as ``outcome``."""
        outcome_sql = f"IF(at_start IS NULL, 'inserted', IF(at_start = {_STATE_STRUCT_SQL}, 'unchanged', 'updated'))"
        joined_df = get_latest_documents(self.documents.read()).join(
            self.start.read(), "id", "left"
        )
        return joined_df.withColumn("outcome", expr(outcome_sql)).drop("at_start")

    def _add(self, captures_df: DataFrame, batch_label: str) -> None:
        if self.documents.has(batch_label):
            return
        appended_df = self.captures.append(captures_df, batch_label)
        self.record_ids.append(appended_df, batch_label)
        if len(self.captures.steps()) == 1:
            run = replace(self.run, landed=appended_df)
        else:
            # Materialize the IDs so Spark knows their size and can broadcast a small set before shuffling captures.
            content_ids_df = materialize(
                appended_df.select("content").distinct(), "contents"
            )
            affected_df = skew_join(
                self.captures.read(near=content_ids_df),
                content_ids_df,
                "content",
                "left_semi",
            )
            run = self.run.rebuilding(materialize(affected_df, "touched"))
        self.documents.upsert(run.newest_documents(), batch_label)


def reindex_late_deliveries(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
) -> DataFrame:
    """Apply late deliveries to a search index, rebuilding only the documents for the affected content IDs."""
    output = output or new_scratch_path(spark, "index")
    index = DeliveryIndex(Run.over(spark, folder, sites, dates), output)
    index.load()
    ingest_delivery_lines(spark, folder, output)
    delivered_df = delivered_captures(spark, output)
    for (delivery_no,) in sorted(
        delivered_df.select("delivery_no").distinct().collect()
    ):
        index.deliver(
            delivered_df.filter(col("delivery_no") == delivery_no), delivery_no
        )
    return index.read().select(
        "id",
        "outcome",
        "window_from",
        "page_downl_id",
        "page_url",
        "archive_active",
        "page_downl_date_first",
        "page_downl_date_last",
        "n_captures",
        "frag_text_id",
    )
