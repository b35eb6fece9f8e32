"""Ingestion and export jobs: validate raw records, ingest new data and extract archive subsets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size

from pagefold.archive import Archive, SiteChoice
from pagefold.functions.html import page_title, extract_text_fragments
from pagefold.functions.text import sha256_id
from pagefold.locations import Location
from pagefold.operators.captures import (
    CAPTURE_SCHEMA,
    parse_captures,
    count_by_reason,
    is_capture,
    get_rejected_records,
)
from pagefold.operators.deliveries import (
    VersionStore,
    get_accepted_captures,
    validate_lines,
    get_line_statuses,
)
from pagefold.operators.pages import decode, pages
from pagefold.operators.selection import STANDARD_DATES, Dates
from pagefold.plans.run import Run
from pagefold.session import configure, run_concurrently
from pagefold.sinks.buckets import write_buckets
from pagefold.sinks.reports import ObservedCounts, write_report
from pagefold.sinks.scratch import materialize, new_scratch_path
from pagefold.sinks.tables import table_path, write_new_tables, write_table
from pagefold.sources.files import list_warc_files, read_delivery_files, read_html_files
from pagefold.sources.records import read_containers, unpack_data, unpack_metadata
from pagefold.sources.schemas import META_COLUMNS
from pagefold.sources.warc import (
    responses_to_metadata,
    parse_warc_records,
    extract_warc_responses,
)

_DATA_RECORD_EXPRS = ("content AS record_id", "'data' AS kind", "payload")
_DELIVERY_TABLES = ("delivered_captures", "rejected_lines")


def land_captures(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write typed captures to the ``captures`` table, partitioned by day, and report dropped record counts.

    If ``output`` is the archive folder, downstream jobs read from this table.
    """
    output = output or new_scratch_path(spark, "landed")
    with Archive(spark, folder).landing("captures", output) as raw_df:
        observed = ObservedCounts(
            raw_df.withColumn("is_capture", is_capture()),
            captures="count_if(is_capture)",
            headers="count_if(kind = 'header')",
            invalid="count_if(is_capture IS NOT TRUE AND kind IS DISTINCT FROM 'header')",
        )
        # Rebalance to avoid small files and to split days that are too large for one task.
        rebalanced_df = parse_captures(observed.rows.filter("is_capture")).hint(
            "rebalance", col("capture_day")
        )
        captures_df = write_table(rebalanced_df, output, "captures", "capture_day")
    write_report(spark, table_path(output, "captures"), observed.counts())
    return captures_df


def quarantine_captures(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write invalid metadata records in full, with their rejection reason, to the ``quarantine`` table."""
    output = output or new_scratch_path(spark, "landed")
    rejected_df = write_table(
        get_rejected_records(Archive(spark, folder).table("meta_records")),
        output,
        "quarantine",
    )
    write_report(spark, table_path(output, "quarantine"), count_by_reason(rejected_df))
    return rejected_df.select("record_id", "reason", "bad_value")


def land_pages(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Decode the best copy for each content ID and write it to the ``decoded_pages`` table.

    If ``output`` is the archive folder, downstream jobs read from this table. Setting ``buckets`` buckets it by
    content ID, so they can join versions to it without shuffling pages. Each bucket is read by one task, so aim
    for a few hundred megabytes per bucket.
    """
    output = output or new_scratch_path(spark, "landed")
    with Archive(spark, folder).landing("decoded_pages", output) as raw_df:
        if buckets:
            return write_buckets(
                pages(raw_df), output, "decoded_pages", "content", buckets
            )
        return write_table(pages(raw_df), output, "decoded_pages")


def ingest_delivery_lines(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files: str | None = None,
    delivery_no: int | None = None,
) -> DataFrame:
    """Ingest delivered JSON lines from the archive table or the ``files`` folder and return each line's status.

    Valid records are deduplicated into ``delivered_captures``; malformed or invalid lines go to ``rejected_lines``.
    Both tables are partitioned by delivery, and a run overwrites only its own partitions. If ``files`` is given
    without ``delivery_no``, previously ingested input keeps its number and new input gets the next available one.
    """
    archive = Archive(spark, folder)
    output = output or new_scratch_path(spark, "landed")
    lines_df = (
        read_delivery_files(spark, files) if files else archive.table("delivery_lines")
    )
    validated_df = materialize(validate_lines(lines_df), "lines")
    if files:
        resolved_delivery_no = (
            _get_or_assign_delivery_no(validated_df, output)
            if delivery_no is None
            else delivery_no
        )
        validated_df = validated_df.withColumn("delivery_no", lit(resolved_delivery_no))
    rejected_df = validated_df.filter("status IN ('malformed', 'invalid')").select(
        "line_id", "delivery_no", "status", "line"
    )
    tables = zip((get_accepted_captures(validated_df), rejected_df), _DELIVERY_TABLES)
    writes = (
        partial(write_table, df, output, name, "delivery_no", keep_others=True)
        for df, name in tables
    )
    run_concurrently(spark, *writes)
    return get_line_statuses(validated_df)


def delivered_captures(spark: SparkSession, output: str) -> DataFrame:
    """Read the captures that ``ingest_delivery_lines`` wrote to ``output``, including ``delivery_no``."""
    return spark.read.schema(f"{CAPTURE_SCHEMA}, delivery_no int").parquet(
        table_path(output, _DELIVERY_TABLES[0])
    )


def merge_late_captures(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge unprocessed deliveries into a version table keyed by content ID."""
    archive = Archive(spark, folder)
    store = VersionStore(spark, output or new_scratch_path(spark, "versions"))
    _, delivered_df = run_concurrently(
        spark,
        lambda: store.load(archive.captures()),
        lambda: materialize(
            get_accepted_captures(validate_lines(archive.table("delivery_lines"))),
            "delivered",
        ),
    )
    for (delivery_no,) in sorted(
        delivered_df.select("delivery_no").distinct().collect()
    ):
        store.merge_delivery(
            delivered_df.filter(f"delivery_no = {delivery_no}"), delivery_no
        )
    return store.read()


def extract_subarchive(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    sites: SiteChoice = None,
    dates: Dates = STANDARD_DATES,
) -> DataFrame:
    """Write the selected records and their pages to a self-contained archive and return its manifest."""
    run = Run.over(spark, folder, sites, dates)
    output = output or new_scratch_path(spark, "archive")
    selected_meta_df = run.selection.records(
        run.archive.table("meta_records")
    ).selectExpr(*META_COLUMNS)
    selected_data_df = run.bodies().selectExpr(*_DATA_RECORD_EXPRS)
    metadata_df, bodies_df = write_new_tables(
        output, meta_records=selected_meta_df, data_records=selected_data_df
    )
    stats_df = bodies_df.selectExpr(
        "record_id AS content",
        "bigint(octet_length(payload)) AS n_bytes",
        "sha2(payload, 256) AS payload_sha",
    )
    return (
        metadata_df.groupBy("content")
        .agg(expr("count(*) AS n_captures"))
        .join(stats_df, "content", "left")
    )


def ingest_loose_pages(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Append standalone HTML from the ``pages`` table or the ``files`` folder to the output's ``data_records``.

    Pages are keyed and deduplicated by content hash; pages already in the output are skipped.
    """
    archive = Archive(spark, folder)
    if files:
        raw_df = read_html_files(spark, files)
    else:
        raw_df = archive.table("pages").selectExpr(
            "page_id", "url", "binary(html) AS payload"
        )
    deduplicated_df = materialize(
        raw_df.filter("octet_length(payload) > 0")
        .groupBy(sha256_id("payload").alias("content"))
        .agg(
            expr("count(*) AS n_files"),
            expr("min_by(url, page_id) AS url"),
            expr("any_value(payload) AS payload"),
        ),
        "loose",
    )
    _append_bodies(
        deduplicated_df, Archive(spark, output or new_scratch_path(spark, "archive"))
    )
    html_col = col("html")
    return decode(deduplicated_df).select(
        "content",
        "n_bytes",
        "n_files",
        "url",
        page_title(html_col).alias("page_title"),
        size(extract_text_fragments(html_col)).cast("long").alias("n_fragments"),
    )


def read_warc_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Unpack WARC files from the ``warc_files`` table or the ``files`` folder into a new archive.

    Writes ``meta_records``, ``data_records`` and a ``damaged_files`` table that records where
    and why parsing of a file stopped early.
    """
    archive = Archive(spark, folder)
    output = output or new_scratch_path(spark, "archive")
    warc_files_df = (
        list_warc_files(spark, files) if files else archive.table("warc_files")
    )
    filtered_df = parse_warc_records(warc_files_df).filter(
        "headers['warc-type'] = 'response' OR problem IS NOT NULL"
    )
    observed = ObservedCounts(
        filtered_df,
        responses="count_if(problem IS NULL)",
        damaged_files="count(problem)",
    )
    records_df = materialize(observed.rows, "warc")
    responses_df = extract_warc_responses(records_df)
    bodies_df = (
        responses_df.filter("payload IS NOT NULL")
        .selectExpr(*_DATA_RECORD_EXPRS)
        .dropDuplicates(["record_id"])
    )
    errors_df = records_df.filter("problem IS NOT NULL").select(
        "file_name", "record_no", "problem"
    )
    write_new_tables(
        output,
        meta_records=responses_to_metadata(responses_df),
        data_records=bodies_df,
        damaged_files=errors_df,
    )
    write_report(spark, output, observed.counts())
    return responses_df.drop("mime_type", "payload")


def unpack_containers(
    spark: SparkSession, files: str, output: str | None = None, file_format: str = "orc"
) -> Archive:
    """Unpack the record envelopes in container files into the metadata and data tables of a new archive.

    Records of kind ``data`` or with a payload go to ``data_records``; all others go to ``meta_records``.
    """
    output = output or new_scratch_path(spark, "archive")
    envelopes_df = read_containers(configure(spark), files, file_format)
    is_data = expr("kind <=> 'data' OR payload IS NOT NULL")
    metadata_df = unpack_metadata(envelopes_df.filter(~is_data))
    bodies_df = unpack_data(envelopes_df.filter(is_data))
    write_new_tables(output, meta_records=metadata_df, data_records=bodies_df)
    return Archive(spark, output)


def _get_or_assign_delivery_no(lines_df: DataFrame, output: str) -> int:
    """Look up the delivery number by the lines' digest, or assign a new one and record it in ``output``."""
    spark = lines_df.sparkSession
    (digest,) = lines_df.selectExpr(
        "md5(concat_ws(' ', count(*), sum(CAST(xxhash64(line) AS decimal(38)))))"
    ).first()
    numbers_by_digest = dict(
        name.split("=") for name in Location(spark, f"{output}/_deliveries").names()
    )
    if digest not in numbers_by_digest:
        dir_names = (
            name
            for table in _DELIVERY_TABLES
            for name in Location(spark, table_path(output, table)).names()
        )
        used_numbers = [
            *numbers_by_digest.values(),
            *(name.removeprefix("delivery_no=") for name in dir_names),
        ]
        numbers_by_digest[digest] = (
            max(map(int, filter(str.isdigit, used_numbers)), default=0) + 1
        )
        Location(
            spark, f"{output}/_deliveries/{digest}={numbers_by_digest[digest]}"
        ).write_text()
    return int(numbers_by_digest[digest])


def _append_bodies(bodies_df: DataFrame, archive: Archive) -> None:
    records_df = bodies_df.selectExpr(*_DATA_RECORD_EXPRS)
    if archive.has("data_records"):
        records_df = records_df.join(
            archive.table("data_records").filter("kind = 'data'"),
            "record_id",
            "left_anti",
        )
    records_df.write.parquet(archive.path("data_records"), mode="append")
