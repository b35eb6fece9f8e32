"""Access to an archive's Parquet tables and the derived views that most jobs read."""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from pagefold.locations import Location
from pagefold.operators.captures import CAPTURE_SCHEMA, captures
from pagefold.operators.pages import PAGE_SCHEMA, page_facts, page_sizes, pages
from pagefold.operators.replies import get_latest_replies, parse_replies
from pagefold.operators.selection import Sites
from pagefold.session import MAX_SHUFFLE_PARTITIONS, configure, tune_shuffle_partitions
from pagefold.sinks.buckets import read_buckets
from pagefold.sinks.tables import table_path
from pagefold.sources.files import read_site_list
from pagefold.sources.schemas import TABLE_SCHEMAS

# A list or DataFrame of sites, the path to a text file of sites, or None for the archive's own site list.
SiteChoice = Sites | str | os.PathLike | None

# Maps each landing table (materialized once and reused by later jobs) to its raw source table.
_LANDING_TABLE_SOURCES = {"captures": "meta_records", "decoded_pages": "data_records"}
_SOURCE_FILE = "_source.json"

# Limit the input size per task, since stored rows can expand up to 100x when split or exploded.
STORED_BYTES_PER_TASK = 4 * 2**20

_log = logging.getLogger(__name__)


class Archive:
    """A set of tables stored at ``<folder>/<name>.parquet``. Keyword arguments override individual table paths.

    If ``land_captures`` or ``land_pages`` has written the ``captures`` or ``decoded_pages`` table, jobs read it
    instead of the raw records as long as it passes the ``landed`` check.

    Opening an archive applies ``session.REQUIRED_SETTINGS`` to the Spark session, including the UTC time zone.
    """

    def __init__(self, spark: SparkSession, folder: str, **paths: str) -> None:
        self.spark = configure(spark)
        self._folder = folder
        self._paths = paths

    def path(self, name: str) -> str:
        """Return the table's path."""
        return self._paths.get(name) or table_path(self._folder, name)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return Location(self.spark, self.path(name)).exists()

    def size(self, name: str) -> int:
        """Return the table's size in bytes."""
        return Location(self.spark, self.path(name)).size()

    def n_tasks(self, landing_table: str) -> int:
        """Return the task count for memory-intensive work on ``captures`` or ``decoded_pages``, landed or not."""
        n_bytes = max(
            self.size(landing_table), self.size(_LANDING_TABLE_SOURCES[landing_table])
        )
        target_tasks = min(n_bytes // STORED_BYTES_PER_TASK + 1, MAX_SHUFFLE_PARTITIONS)
        return max(target_tasks, self.spark.sparkContext.defaultParallelism)

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema, scaling up the session's shuffle partitions for its size."""
        tune_shuffle_partitions(self.spark, self.size(name), STORED_BYTES_PER_TASK)
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    @contextmanager
    def landing(self, name: str, output: str) -> Iterator[DataFrame]:
        """Yield the source records for table ``name`` and mark it landed once the block has written to ``output``."""
        source_metadata = self._source_of(name)
        yield self.table(_LANDING_TABLE_SOURCES[name])
        Location(self.spark, f"{table_path(output, name)}/{_SOURCE_FILE}").write_text(
            json.dumps(source_metadata)
        )

    def landed(self, name: str) -> bool:
        """Return whether the ``captures`` or ``decoded_pages`` landing table exists and is usable.

        A table is unusable if its write was interrupted, or if it was built from this archive's raw table and that
        table's size has since changed. In either case a warning is logged and jobs fall back to the raw records.
        """
        if not self.has(name):
            return False
        marker = Location(self.spark, f"{self.path(name)}/{_SOURCE_FILE}")
        saved = json.loads(marker.exists() and marker.read_text() or "{}")
        current = self._source_of(name)
        is_usable = bool(saved) and (
            saved["path"] != current["path"] or saved["n_bytes"] == current["n_bytes"]
        )
        if not is_usable:
            _log.warning(
                "%s is unfinished or out of date; reading %s instead",
                self.path(name),
                current["path"],
            )
        return is_usable

    def captures(self) -> DataFrame:
        """Return all captures with typed columns."""
        if self.landed("captures"):
            columns = [column.split()[0] for column in CAPTURE_SCHEMA.split(", ")]
            return (
                self.spark.read.schema(CAPTURE_SCHEMA)
                .parquet(self.path("captures"))
                .select(columns)
            )
        return captures(self.table("meta_records"))

    def active_captures(self) -> DataFrame:
        """Return the captures whose page was active at crawl time."""
        return self.captures().filter("active")

    def pages(self) -> DataFrame:
        """Return all decoded pages."""
        if self.landed("decoded_pages"):
            return read_buckets(
                self.spark, self.path("decoded_pages"), PAGE_SCHEMA, "content"
            )
        return pages(self.table("data_records"))

    def page_sizes(self) -> DataFrame:
        """Return ``content`` and ``n_bytes`` for every page."""
        if self.landed("decoded_pages"):
            return self.pages().select("content", "n_bytes")
        return page_sizes(self.table("data_records"))

    def page_facts(self, expressions: Mapping[str, Column]) -> DataFrame:
        """Return ``content`` and the given expressions over ``html`` for every page. Values should be small."""
        if self.landed("decoded_pages"):
            aliased_columns = (expr.alias(name) for name, expr in expressions.items())
            return (
                self.pages()
                .filter("content IS NOT NULL")
                .select("content", *aliased_columns)
            )
        return page_facts(self.table("data_records"), expressions)

    def replies(self, *fields: str) -> DataFrame:
        """Return ``objects`` from the latest segmenter reply per ``content``, optionally limited to ``fields``."""
        return parse_replies(
            get_latest_replies(self.table("fragment_replies")), *fields
        )

    def sites(self, selection: SiteChoice = None) -> Sites:
        """Resolve a job's site selection, defaulting to the archive's site list."""
        if selection is None:
            return self.table("site_list")
        if isinstance(selection, str | os.PathLike):
            return read_site_list(self.spark, os.fspath(selection))
        return selection

    def _source_of(self, landing_table: str) -> dict[str, str | int]:
        source_location = Location(
            self.spark, self.path(_LANDING_TABLE_SOURCES[landing_table])
        )
        return {"path": source_location.address(), "n_bytes": source_location.size()}
