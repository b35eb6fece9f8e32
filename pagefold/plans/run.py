"""Shared pipeline for the indexing and event jobs: select versions and join them to their parsed pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, desc, expr, isnull

from pagefold.archive import Archive, SiteChoice
from pagefold.functions.html import (
    extract_fragment_date_strings,
    extract_header_fields,
    page_title,
)
from pagefold.operators.captures import REJECTION_REASONS, first_validation_error
from pagefold.operators.documents import (
    fragment_documents,
    build_documents_from_histories,
)
from pagefold.operators.events import event_date, extract_page_events
from pagefold.operators.membership import MAX_BROADCAST_BYTES, IdBloomFilter
from pagefold.operators.pages import (
    select_best_copies,
    decode,
    html_fragment_list,
    page_facts,
    page_sizes,
)
from pagefold.operators.replies import (
    get_latest_replies,
    parse_replies,
    reply_fragment_list,
)
from pagefold.operators.segmentation import collect_segments
from pagefold.operators.selection import (
    DENIED_URL_PARTS,
    STANDARD_DATES,
    Dates,
    DateWindow,
    Selection,
    date_windows,
    filter_window,
)
from pagefold.operators.skew import top_per_group
from pagefold.operators.versions import (
    HISTORY_COLUMNS,
    join_content_attributes,
    fold_versions,
    build_history_entries,
    with_short_histories,
)
from pagefold.session import run_concurrently
from pagefold.sinks.reports import ObservedCounts
from pagefold.sinks.scratch import materialize, new_scratch_path
from pagefold.sinks.tables import write_table

# Below this size, shuffling the whole content archive is cheaper than building a Bloom filter of the selected IDs.
PREFILTER_MIN_BYTES = 2**30
# Runs for individual content IDs or windows are so selective that the Bloom filter pays off at a much smaller size.
REBUILD_PREFILTER_FROM_BYTES = 2**24


class Fragmenter(Enum):
    """The strategy a run uses to obtain page fragments."""

    REPLIES = "the stored replies of the segmentation service"
    BLOCKS = "the HTML, cut at every block tag"
    STRUCTURE = "the HTML, cut into whole posts along its element tree"


@dataclass(frozen=True)
class Run:
    """A pipeline run over a selected subset of an archive.

    Versions, pages and replies are each reduced to one row per content ID (and window) before joining,
    so the joins have no hot keys and share the same partitioning. Header fields are extracted during
    the scan. Page bodies are shuffled only for segmentation, and at most once. Bucketed pages
    are joined without being shuffled.

    By default, Spark sizes partitions by bytes. ``parse_partitions`` sets a fixed partition count for
    segmenting pages or sending them to a service, and ``partitions`` sets one for writing the results.
    If ``landed`` is set, the run selects from those typed captures instead of the archive's.
    """

    archive: Archive
    selection: Selection
    fragmenter: Fragmenter = Fragmenter.REPLIES
    partitions: int | None = None
    parse_partitions: int | None = None
    prefilter_from_bytes: int = PREFILTER_MIN_BYTES
    landed: DataFrame | None = None

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        folder: str,
        sites: SiteChoice = None,
        dates: Dates = STANDARD_DATES,
        fragmenter: Fragmenter = Fragmenter.REPLIES,
        denied: Sequence[str] = DENIED_URL_PARTS,
        **partitioning: int | None,
    ) -> Run:
        """Create a run for an archive folder. ``partitioning`` may set ``partitions`` and ``parse_partitions``."""
        archive = Archive(spark, folder)
        return cls(
            archive,
            Selection(archive.sites(sites), date_windows(dates), denied),
            fragmenter,
            **partitioning,
        )

    def only(self, *windows: DateWindow) -> Run:
        """Return a copy limited to the given consecutive windows. Other pages and replies are dropped at scan time."""
        threshold = min(self.prefilter_from_bytes, REBUILD_PREFILTER_FROM_BYTES)
        return replace(
            self,
            selection=replace(self.selection, windows=windows),
            prefilter_from_bytes=threshold,
        )

    def rebuilding(self, captures_df: DataFrame) -> Run:
        """Return a copy for a few content IDs' typed captures. Other pages and replies are dropped at scan time."""
        threshold = min(self.prefilter_from_bytes, REBUILD_PREFILTER_FROM_BYTES)
        return replace(self, landed=captures_df, prefilter_from_bytes=threshold)

    @property
    def spark(self) -> SparkSession:
        """The run's Spark session."""
        return self.archive.spark

    @cached_property
    def captures(self) -> DataFrame:
        """The selected captures."""
        if self._landed_captures is not None:
            return self.selection.landed(self._landed_captures)
        return self.selection.captures(self.archive.table("meta_records"))

    def versions(self) -> DataFrame:
        """Return the selected versions, materialized for large archives so the Bloom filter needs no extra scan."""
        return self._folded[0]

    def count_rejected(self) -> dict[str, int]:
        """Return the number of rejected raw records in the run's date range, by reason.

        The counts are observed while ``versions`` is computed, so an action must run on that DataFrame first.
        """
        _, observed = self._folded
        return (
            {reason: count for reason, count in observed.counts().items() if count}
            if observed
            else {}
        )

    def bodies(self, excluded_df: DataFrame | None = None) -> DataFrame:
        """Return the best stored copy for each selected content ID that is not in ``excluded_df``."""
        bodies_df = self._wanted(
            select_best_copies(self._narrowed("data_records", "record_id"))
        )
        return (
            bodies_df
            if excluded_df is None
            else bodies_df.join(excluded_df, "content", "left_anti")
        )

    def spread(self, bodies_df: DataFrame) -> DataFrame:
        """Decode page bodies, repartitioning them first if ``parse_partitions`` is set."""
        return decode(self._for_parsing(bodies_df))

    def with_pages(
        self, versions_df: DataFrame, attrs: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add ``has_page`` and small attributes derived from the ``html`` column, or the page size by default."""
        if self._landed_pages is not None:
            return join_content_attributes(
                versions_df,
                self._landed_pages,
                "has_page",
                attrs or {"n_bytes": col("n_bytes")},
            )
        records_df = self._narrowed("data_records", "record_id")
        attrs_df = (
            page_sizes(records_df) if attrs is None else page_facts(records_df, attrs)
        )
        return join_content_attributes(
            versions_df,
            attrs_df,
            "has_page",
            {name: col(name) for name in attrs or ["n_bytes"]},
        )

    def with_titles(self, versions_df: DataFrame) -> DataFrame:
        """Add ``has_page`` and ``page_title``."""
        return self.with_pages(versions_df, {"page_title": page_title(col("html"))})

    def with_replies(
        self, versions_df: DataFrame, attrs: Mapping[str, Column], *fields: str
    ) -> DataFrame:
        """Add ``has_reply`` and attributes of the latest reply's ``objects``, parsing only ``fields`` if given."""
        latest_df = get_latest_replies(self._narrowed("fragment_replies", "content"))
        # For small archives, parsing unselected replies is cheaper than filtering them out.
        latest_df = self._wanted(latest_df) if self._is_large else latest_df
        return join_content_attributes(
            versions_df, parse_replies(latest_df, *fields), "has_reply", attrs
        )

    def with_fragments(self, versions_df: DataFrame) -> DataFrame:
        """Add the page's header fields and ``fragments``, which is null if the page could not be segmented."""
        html_col = col("html")
        if self.fragmenter is Fragmenter.BLOCKS:
            return self._with_cut_pages(
                versions_df,
                extract_header_fields(html_col)
                | {"fragments": html_fragment_list(html_col)},
            )
        if self.fragmenter is Fragmenter.STRUCTURE:
            with_headers_df = self._with_cut_pages(
                versions_df, extract_header_fields(html_col)
            )
            return self._with_segments(with_headers_df, {"fragments": col("segments")})
        with_headers_df = self.with_pages(versions_df, extract_header_fields(html_col))
        return self.with_replies(
            with_headers_df, {"fragments": reply_fragment_list(col("objects"))}
        )

    def with_event_facts(self, versions_df: DataFrame) -> DataFrame:
        """Add ``page_title`` and ``event_date``, parsing only the required parts of each page."""
        html_col = col("html")
        title_attrs = {"page_title": page_title(html_col)}
        if self.fragmenter is Fragmenter.BLOCKS:
            # Small archives have too few scan tasks for this expensive step, so repartition their bodies first.
            add_attrs = (
                self.with_pages
                if self._is_large and not self.parse_partitions
                else self._with_cut_pages
            )
            return add_attrs(
                versions_df,
                title_attrs
                | {"event_date": event_date(extract_fragment_date_strings(html_col))},
            )
        if self.fragmenter is Fragmenter.STRUCTURE:
            earliest_date = expr(
                "array_min(transform(segments, segment -> get(segment.frag_date, 0)))"
            )
            return self._with_segments(
                self._with_cut_pages(versions_df, title_attrs),
                {"event_date": earliest_date},
            )
        with_titles_df = self.with_pages(versions_df, title_attrs)
        return self.with_replies(
            with_titles_df, {"event_date": event_date(col("objects.date"))}, "date"
        )

    @cached_property
    def parsed(self) -> DataFrame:
        """The output of ``with_fragments`` plus ``n_fragments``, materialized to avoid reparsing pages."""
        return self._parse(self.versions())

    @cached_property
    def listed(self) -> DataFrame:
        """The input to ``documents``: like ``parsed``, with short histories pre-joined to avoid shuffling fragments.

        If ``partitions`` is set, fragments are shuffled anyway, so this is just ``parsed``.
        """
        if self.partitions:
            return self.parsed
        versions_df, captures_df = run_concurrently(
            self.spark, self._stored_versions, lambda: self._capture_times
        )
        return self._parse(with_short_histories(versions_df, captures_df))

    def documents(self) -> DataFrame:
        """Build the run's search documents, one per fragment and window."""
        if self.partitions:
            return fragment_documents(
                self.listed,
                build_history_entries(self.captures),
                partitions=self.partitions,
            )
        return build_documents_from_histories(self.listed, self._capture_times)

    def newest_documents(self, together: Column | None = None) -> DataFrame:
        """Build documents for only the latest window of each content ID, including ``n_captures``."""
        latest_df = top_per_group(
            self.parsed, ["content"], [desc("window_from")], 1
        ).drop("place")
        history_df = build_history_entries(self.captures)
        return fragment_documents(
            latest_df,
            history_df,
            "n_captures",
            partitions=self.partitions,
            together=together,
        )

    def events(self) -> DataFrame:
        """Extract one event for each version that has a title and a date."""
        return extract_page_events(self.with_event_facts(self.versions()))

    def _parse(self, versions_df: DataFrame) -> DataFrame:
        return materialize(
            self.with_fragments(versions_df).withColumn(
                "n_fragments", array_size("fragments")
            )
        )

    def _stored_versions(self) -> DataFrame:
        return (
            self.versions()
            if self._is_large
            else materialize(self.versions(), "versions")
        )

    @cached_property
    def _capture_times(self) -> DataFrame:
        return write_table(
            self.captures.select(*HISTORY_COLUMNS),
            new_scratch_path(self.spark, "captures"),
            "times",
        )

    def _with_cut_pages(
        self, versions_df: DataFrame, attrs: Mapping[str, Column]
    ) -> DataFrame:
        return join_content_attributes(
            versions_df, self._pages_to_cut(), "has_page", attrs
        )

    def _with_segments(
        self, versions_df: DataFrame, attrs: Mapping[str, Column]
    ) -> DataFrame:
        pages_df = self._pages_to_cut()
        if not self.parse_partitions:
            pages_df = pages_df.repartition(
                self.archive.n_tasks("decoded_pages"), "content"
            )
        return join_content_attributes(
            versions_df, collect_segments(pages_df), "has_segments", attrs
        )

    def _pages_to_cut(self) -> DataFrame:
        if self._landed_pages is None:
            return self.spread(self.bodies())
        return self._for_parsing(self._wanted(self._landed_pages))

    def _for_parsing(self, df: DataFrame) -> DataFrame:
        return (
            df.repartition(self.parse_partitions, "content")
            if self.parse_partitions
            else df
        )

    @cached_property
    def _landed_pages(self) -> DataFrame | None:
        return (
            self._probable(self.archive.pages(), "content")
            if self.archive.landed("decoded_pages")
            else None
        )

    @cached_property
    def _landed_captures(self) -> DataFrame | None:
        return (
            self.archive.captures()
            if self.landed is None and self.archive.landed("captures")
            else self.landed
        )

    @cached_property
    def _folded(self) -> tuple[DataFrame, ObservedCounts | None]:
        if self._landed_captures is None:
            records_df = filter_window(
                self.archive.table("meta_records"), self.selection.period
            )
            count_exprs = {
                reason: f"count_if(fault = '{reason}' AND kind IS DISTINCT FROM 'header')"
                for reason in REJECTION_REASONS
            }
            observed = ObservedCounts(
                records_df.withColumn("fault", first_validation_error()["reason"]),
                **count_exprs,
            )
            versions_df = fold_versions(
                self.selection.captures(observed.rows, isnull("fault"))
            )
        else:
            versions_df = fold_versions(self.captures)
            observed = None
        return (
            materialize(versions_df, "versions") if self._is_large else versions_df
        ), observed

    @cached_property
    def _is_large(self) -> bool:
        return self.archive.size("data_records") >= self.prefilter_from_bytes

    @cached_property
    def _id_filter(self) -> IdBloomFilter:
        return IdBloomFilter.build(
            self.versions(), "content", max_bytes=MAX_BROADCAST_BYTES
        )

    def _narrowed(self, table_name: str, id_column: str) -> DataFrame:
        """Read a table. For large archives, a Bloom filter drops most unselected rows before any shuffle."""
        return self._probable(self.archive.table(table_name), id_column)

    def _probable(self, df: DataFrame, id_column: str) -> DataFrame:
        return self._id_filter.keep_probable(df, id_column) if self._is_large else df

    def _wanted(self, df: DataFrame) -> DataFrame:
        selected_df = (
            self.versions()
            if self._is_large
            else self.captures.select("content").distinct()
        )
        return df.join(selected_df, "content", "left_semi")
