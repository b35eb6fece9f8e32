"""Remove sites from the stored captures, pages and search index."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, lit, lower, pmod

from pagefold.archive import SiteChoice
from pagefold.functions.sessions import parse_session_site
from pagefold.operators.documents import CAPTURE_ARRAY_COLUMNS, get_latest_documents
from pagefold.operators.selection import STANDARD_DATES, Dates
from pagefold.operators.skew import skew_join
from pagefold.plans.run import Run
from pagefold.sinks.reports import write_report
from pagefold.sinks.scratch import materialize, materialize_counted, new_scratch_path
from pagefold.sinks.shelves import ShardUpdate, ShardedTables
from pagefold.sinks.tables import large_array_options

WITHDRAWN_SITES = ("zorvanel.example",)
DEFAULT_NUM_SHARDS = 32

_log = logging.getLogger(__name__)


class ShardedArchive:
    """An archive's captures and pages and a run's search index, stored as sharded tables to support site takedowns.

    Sites are hashed into ``num_shards`` shards, and each page or document is co-located with one of the sites that
    captured it. A takedown therefore rewrites little besides the shards of the withdrawn sites.
    """

    def __init__(
        self, run: Run, folder: str, num_shards: int = DEFAULT_NUM_SHARDS
    ) -> None:
        self._run = run
        self._folder = folder
        self._n_shelves = num_shards
        self.tables = ShardedTables(
            run.spark, folder, documents=large_array_options(CAPTURE_ARRAY_COLUMNS)
        )

    def load(self) -> None:
        """Write the captures, pages and documents tables, unless they already exist."""
        if self.tables.exist():
            return
        captures = self._run.archive.captures().withColumn(
            "shelf", self._shelf(col("site"))
        )
        content_shards = captures.groupBy("content").agg(F.min("shelf").alias("shelf"))
        pages = self._run.archive.pages().join(
            content_shards.hint("merge"), "content", "left"
        )
        self.tables.apply(
            captures=ShardUpdate(captures),
            pages=ShardUpdate(pages.fillna(self._n_shelves, ["shelf"])),
            documents=ShardUpdate(self._documents(self._run), gathered=True),
        )

    def index(self) -> DataFrame:
        """Return the latest search documents, with all fields."""
        return get_latest_documents(self.tables.read("documents")).drop("shelf")

    def withdraw(self, sites: str | Sequence[str]) -> DataFrame:
        """Delete the sites' captures and the pages that only they reference, and rebuild the affected documents.

        Site names are case-insensitive. Returns ``content``, ``n_removed`` and ``page_deleted`` for each content
        that lost a capture. The folder's report counts the rows deleted from each table. Replaced files are deleted
        if this instance wrote them; those of earlier runs are no longer read, and the report lists them as ``to_erase``.
        """
        site_names = [
            lower(lit(site))
            for site in ([sites] if isinstance(sites, str) else sites)
            if site
        ]
        is_withdrawn = lower("site").isin(*site_names)
        counts_before = self._counts()
        withdrawn_counts = (
            self.tables.read("captures")
            .filter(is_withdrawn)
            .groupBy("content", "shelf")
            .count()
        )
        removed, n_removed = materialize_counted(withdrawn_counts, "removed")
        affected = materialize(
            removed.groupBy("content").agg(F.sum("count").alias("n_removed")), "lost"
        )
        remaining_captures = (
            self.tables.read("captures").filter(~is_withdrawn).drop("shelf")
        )
        shared_captures = materialize(
            skew_join(remaining_captures, affected, "content", "left_semi"), "shared"
        )
        unreferenced = affected.join(
            shared_captures.select("content").distinct(), "content", "left_anti"
        )
        orphans = materialize(
            self.tables.read("pages")
            .select("content")
            .join(unreferenced, "content", "left_semi")
        )
        if n_removed:
            shards = [
                shard for (shard,) in removed.select("shelf").distinct().collect()
            ]
            doc_update = self.tables.without(
                "documents",
                "page_downl_id",
                affected.selectExpr("content AS page_downl_id"),
            )
            rebuilt_docs = self._documents(self._run.rebuilding(shared_captures))
            self.tables.apply(
                captures=ShardUpdate(
                    self.tables.read("captures", shards).filter(~is_withdrawn), shards
                ),
                pages=self.tables.without("pages", "content", orphans),
                documents=ShardUpdate(
                    doc_update.rows.unionByName(rebuilt_docs),
                    doc_update.replaced,
                    gathered=True,
                ),
            )
        if stale_paths := self.tables.erase_replaced():
            _log.warning(
                "%d folders of earlier runs may still hold withdrawn rows; see the report",
                len(stale_paths),
            )
        deleted_counts = {
            table: counts_before[table] - count
            for table, count in self._counts().items()
        }
        write_report(
            self._run.spark,
            self._folder,
            {"deleted": deleted_counts, "to_erase": stale_paths},
        )
        return affected.join(
            orphans.withColumn("page_deleted", lit(True)), "content", "left"
        ).fillna(False)

    def _counts(self) -> dict[str, int]:
        return {
            table: self.tables.read(table).count()
            for table in ("captures", "pages", "documents")
        }

    def _documents(self, run: Run) -> DataFrame:
        shard = self._shelf(parse_session_site(element_at("crawl_id", -1)))
        return run.newest_documents(together=shard).withColumn("shelf", shard)

    def _shelf(self, site: Column) -> Column:
        return pmod(F.hash(lower(site)), lit(self._n_shelves))


def withdraw_sites(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    withdrawn: str | Sequence[str] = WITHDRAWN_SITES,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
    num_shards: int = DEFAULT_NUM_SHARDS,
) -> DataFrame:
    """Remove sites from the stored captures, pages and index, keeping content that other sites share.

    The archive's source tables are not modified. Returns, for every content that had a capture or a page, what was
    removed and what remains in the stored tables. See ``ShardedArchive.withdraw`` for which files are deleted.
    """
    archive = ShardedArchive(
        Run.over(spark, folder, sites, dates),
        output or new_scratch_path(spark, "holdings"),
        num_shards,
    )
    archive.load()
    removed = archive.withdraw(withdrawn)
    remaining_dfs = [
        archive.tables.read("captures").selectExpr("content", "true AS is_capture"),
        archive.tables.read("pages").selectExpr("content", "true AS is_page"),
        archive.index().selectExpr(
            "page_downl_id AS content", "id", "window_from", "page_url"
        ),
    ]
    status_sql = "CASE WHEN any(is_page) THEN 'kept' WHEN any(page_deleted) THEN 'deleted' ELSE 'none' END"
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            remaining_dfs,
            removed,
        )
        .groupBy("content")
        .agg(
            expr("coalesce(sum(n_removed), 0) AS n_removed"),
            expr("count(is_capture) AS n_kept"),
            expr(f"{status_sql} AS page_status"),
            expr("count(id) AS n_documents"),
            expr("max(window_from) AS window_from"),
            expr("max(page_url) AS page_url"),
        )
    )
