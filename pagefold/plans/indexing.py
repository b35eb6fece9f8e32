"""The main indexing job and its stages, which turn archived captures and pages into search documents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr

from pagefold.archive import SiteChoice
from pagefold.functions.html import extract_header_fields
from pagefold.operators import documents, versions
from pagefold.operators.documents import CAPTURE_ARRAY_COLUMNS, DOCUMENT_SCHEMA
from pagefold.operators.events import event_date
from pagefold.operators.membership import IdBloomFilter
from pagefold.operators.replies import reply_fragment_list
from pagefold.operators.selection import (
    DENIED_URL_PARTS,
    STANDARD_DATES,
    Dates,
    window_table,
)
from pagefold.plans.run import Fragmenter, Run
from pagefold.session import preferring, run_concurrently
from pagefold.sinks.incremental import KeyedTable
from pagefold.sinks.reports import count_by_window, upsert_window_counts
from pagefold.sinks.scratch import materialize, new_scratch_path
from pagefold.sinks.tables import (
    DEFAULT_BATCH_SIZE,
    WindowedOutput,
    large_array_options,
    table_path,
    write_table,
)

# Stored versions expand about 30x into documents. With the default partition size,
# a few long-running tasks would write them all.
_SMALL_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


def select_captures(
    spark: SparkSession,
    folder: str,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
    denied: Sequence[str] = DENIED_URL_PARTS,
) -> DataFrame:
    """Return the selected sites' captures with their date windows, excluding URLs that contain a denylisted part."""
    captures = Run.over(spark, folder, sites, dates, denied=denied).captures
    return captures.select(
        "window_from", "window_to", "record_id", "content", "url", "site", "captured_at"
    )


def fold_versions(
    spark: SparkSession,
    folder: str,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
) -> DataFrame:
    """Aggregate the selected captures into one version per window and content."""
    return versions.fold_versions(Run.over(spark, folder, sites, dates).captures)


def prefilter_content(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
) -> DataFrame:
    """Prefilter the stored contents for a run using a Bloom filter, which is saved as the table ``wanted_ids``.

    Every required content passes the filter; the false positive rate is about 3%.
    """
    run = Run.over(spark, folder, sites, dates)
    output = output or new_scratch_path(spark, "prefilter")
    write_table(
        IdBloomFilter.build(run.captures, "content").as_table(), output, "wanted_ids"
    )
    bloom_filter = IdBloomFilter.load(spark, table_path(output, "wanted_ids"))
    candidates = bloom_filter.keep_probable(
        run.archive.table("data_records").filter("kind = 'data'"), "record_id"
    )
    return candidates.groupBy(expr("record_id AS content")).agg(
        expr("count(*) AS n_copies")
    )


def page_documents(
    spark: SparkSession,
    folder: str,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
) -> DataFrame:
    """Build one search document per version of a stored page, with its header fields and capture history."""
    run = Run.over(spark, folder, sites, dates)
    page_versions = materialize(
        run.with_pages(run.versions(), extract_header_fields(col("html"))), "paged"
    )
    return documents.build_page_documents(
        page_versions, versions.build_history_entries(run.captures)
    )


def capture_histories(
    spark: SparkSession,
    folder: str,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
) -> DataFrame:
    """Return every version's capture history as numbered rows, which avoids the size limit of an array column."""
    return versions.number_captures(Run.over(spark, folder, sites, dates).captures)


def index_fragments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
    batch_size: int = DEFAULT_BATCH_SIZE,
    **parallelism: int | None,
) -> DataFrame:
    """Write one search document per window and fragment from the segmentation service's replies."""
    return store_documents(
        Run.over(spark, folder, sites, dates, **parallelism), output, batch_size
    )


def index_fragments_from_html(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
    batch_size: int = DEFAULT_BATCH_SIZE,
    **parallelism: int | None,
) -> DataFrame:
    """Write fragment documents without the segmentation service, splitting the HTML into blocks on the cluster."""
    return store_documents(
        Run.over(spark, folder, sites, dates, Fragmenter.BLOCKS, **parallelism),
        output,
        batch_size,
    )


def index_fragments_by_structure(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
    batch_size: int = DEFAULT_BATCH_SIZE,
    **parallelism: int | None,
) -> DataFrame:
    """Write fragment documents without the segmentation service, keeping each post's author, date and text together."""
    return store_documents(
        Run.over(spark, folder, sites, dates, Fragmenter.STRUCTURE, **parallelism),
        output,
        batch_size,
    )


def export_index_batches(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
    batch_size: int = DEFAULT_BATCH_SIZE,
    **parallelism: int | None,
) -> DataFrame:
    """Write the documents as JSON Lines files for bulk loading, and list the documents in each file."""
    exported = store_documents(
        Run.over(spark, folder, sites, dates, **parallelism), output, batch_size, "json"
    )
    return exported.selectExpr(
        "window_from",
        "page_downl_id",
        "id",
        "substring_index(_metadata.file_path, '/', -2) AS batch_file",
        "page_url",
        "page_title",
        "page_published_date",
        "frag_author",
        "frag_date",
        "frag_href",
        "frag_ratio",
        "frag_text",
    )


def upsert_search_index(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
) -> DataFrame:
    """Upsert each window's documents into the stored index by id, oldest window first.

    Documents from later windows take precedence, so an old window can be safely rerun at any time.
    """
    run = Run.over(spark, folder, sites, dates)
    output = output or new_scratch_path(spark, "index")
    index = _index_table(spark, output)
    for window in run.selection.windows:
        parsed = run.parsed.filter(col("window_from") == window.start)
        entries = versions.build_history_entries(run.only(window).captures)
        index.upsert(documents.fragment_documents(parsed, entries, "n_captures"))
    return read_search_index(spark, output).selectExpr(
        "id",
        "window_from",
        "page_downl_id",
        "page_url",
        "archive_active",
        "archive_country",
        "page_downl_date_first",
        "page_downl_date_last",
        "n_captures",
        "page_title",
        "frag_text",
        "frag_text_id",
        "frag_date_level",
    )


def parse_failures(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
) -> DataFrame:
    """Write the versions that produce no documents, with the failure reason, to the table ``retries``."""
    run = Run.over(spark, folder, sites, dates)
    parsed = run.with_replies(
        run.with_pages(run.versions()), {"n_fragments": array_size("objects")}, "date"
    )
    return write_table(
        documents.find_failed_versions(parsed),
        output or new_scratch_path(spark, "failures"),
        "retries",
    )


def run_stage_counts(
    spark: SparkSession,
    folder: str,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
) -> DataFrame:
    """Count the output of each stage of a run per window, in a single pass and without building documents."""
    run = Run.over(spark, folder, sites, dates)
    objects = col("objects")
    attributes = {
        "n_fragments": array_size(reply_fragment_list(objects)),
        "event_date": event_date(objects["date"]),
    }
    parsed = run.with_replies(run.with_titles(run.versions()), attributes)
    counts = parsed.groupBy("window_from").agg(
        expr("sum(n_captures) AS n_captures"),
        expr("count(*) AS n_versions"),
        expr("count_if(has_page) AS n_pages"),
        expr("count_if(has_page AND n_fragments IS NULL) AS n_unparsed"),
        expr("sum(IF(has_page, n_fragments, 0)) AS n_documents"),
        expr("count(page_title, event_date) AS n_events"),
    )
    return (
        window_table(spark, run.selection.windows)
        .join(counts, "window_from", "left")
        .fillna(0)
    )


def read_search_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest document per id, with all fields, from an index maintained by ``upsert_search_index``."""
    # Ids can collide even within one window, when one content id equals another followed by digits.
    return documents.get_latest_documents(_index_table(spark, path).read())


def store_documents(
    run: Run, output: str | None, batch_size: int, file_format: str = "parquet"
) -> DataFrame:
    """Write all windows of a run in one pass, report its counts and read back the stored documents."""
    target = WindowedOutput(
        run.spark,
        output or new_scratch_path(run.spark, "documents"),
        file_format,
        batch_size,
    )
    write_documents(run, target)
    return target.read(DOCUMENT_SCHEMA, run.selection.window_starts)


def write_documents(run: Run, target: WindowedOutput) -> dict[date, dict[str, int]]:
    """Overwrite the run's windows in ``target`` with their documents; report and return per-window stage counts."""
    window_starts = run.selection.window_starts
    documents_df = run.documents()
    stage_metrics = {
        "captures": "sum(n_captures)",
        "versions": "count(*)",
        "pages": "count_if(has_page)",
        "unusable_pages": "count_if(has_page AND n_fragments IS NULL)",
        "documents": "sum(IF(has_page, n_fragments, 0))",
    }
    with preferring(run.spark, _SMALL_SCAN_SETTINGS):
        _, counts = run_concurrently(
            run.spark,
            lambda: target.replace(
                documents_df, window_starts, long_lists=CAPTURE_ARRAY_COLUMNS
            ),
            lambda: count_by_window(run.listed, window_starts, **stage_metrics),
        )
    upsert_window_counts(
        run.spark, target.folder, counts, rejected_records=run.count_rejected()
    )
    return counts


def document_table(
    spark: SparkSession, path: str, key: str, extra_columns: str, batch_size: int = 0
) -> KeyedTable:
    """Return a keyed table of full documents, with at most ``batch_size`` records per file (0 for no limit).

    When keyed by id, it keeps the document from the latest window regardless of write order.
    """
    options = large_array_options(CAPTURE_ARRAY_COLUMNS) | {
        "maxRecordsPerFile": str(batch_size)
    }
    rank_columns = ("window_from", "page_downl_id") if key == "id" else ()
    return KeyedTable(
        spark,
        path,
        f"{DOCUMENT_SCHEMA}, {extra_columns}",
        [key],
        rank=rank_columns,
        options=options,
    )


def _index_table(spark: SparkSession, path: str) -> KeyedTable:
    return document_table(spark, path, "id", "n_captures bigint")
