"""Validate raw metadata records and parse them into typed captures.

A *capture* is one fetch of one URL: a record of kind ``metadata`` with a content id, a URL, a
well-formed crawl session and a well-formed fetch time.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from pagefold.functions.dates import is_fetch_time
from pagefold.functions.sessions import (
    is_session,
    parse_session_site,
    parse_session_time,
)

# Sort key that defines the "first" and "last" capture, so results do not depend on input order.
CAPTURE_ORDER = ("captured_at", "crawl_session", "record_id")

# Raw columns that can fail validation and cause a record to be rejected.
REJECTION_REASONS = ("kind", "content", "url", "crawl_session", "date")

CAPTURE_SCHEMA = (
    "record_id string, content string, url string, site string, crawl_session string, crawled_at timestamp, "
    "captured_at timestamp, capture_day date, active boolean, corpus string, mime_type string, "
    "client_country string, client_lang string, level string"
)


def is_capture() -> Column:
    """Return a predicate for whether a raw record is a valid capture. Treat a null result as false."""
    return reduce(and_, _validation_rules().values())


def parse_captures(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse valid capture records into typed columns, followed by ``extra_cols``."""
    session_cols = {
        "site": parse_session_site("crawl_session"),
        "crawled_at": parse_session_time("crawl_session"),
    }
    return records.withColumns(session_cols).selectExpr(
        "record_id",
        "content",
        "url",
        "site",
        "crawl_session",
        "crawled_at",
        "try_cast(`date` AS timestamp) AS captured_at",
        "try_cast(`date` AS date) AS capture_day",
        "active <=> '1' AS active",
        "corpus",
        "type AS mime_type",
        "client_country",
        "client_lang",
        "level",
        *extra_cols,
    )


def captures(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one typed row per valid capture in the raw records, without deduplicating."""
    return parse_captures(records.filter(is_capture()), *extra_cols)


def first_validation_error() -> Column:
    """Return a struct of the first invalid column (``reason``) and its ``bad_value``, or null for a valid capture."""
    errors = (
        when(
            ~check.eqNullSafe(True),
            expr(f"named_struct('reason', '{column}', 'bad_value', {column})"),
        )
        for column, check in _validation_rules().items()
    )
    return coalesce(*errors)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return non-header records that fail validation, with all their columns plus ``reason`` and ``bad_value``."""
    return (
        records.withColumn("fault", first_validation_error())
        .filter("kind IS DISTINCT FROM 'header' AND fault IS NOT NULL")
        .selectExpr(*records.columns, "fault.*")
    )


def count_by_reason(rejected: DataFrame) -> dict[str, int]:
    """Count rejected rows by reason. There are few possible reasons, so the result is safe to collect."""
    return dict(rejected.groupBy("reason").count().collect())


def first_capture(*columns: str) -> Column:
    """Aggregate a group to a struct of its first capture's ``CAPTURE_ORDER`` columns and ``columns``."""
    return expr(f"min(struct({', '.join((*CAPTURE_ORDER, *columns))}))")


def last_capture(*columns: str) -> Column:
    """Aggregate a group to a struct of its last capture's ``CAPTURE_ORDER`` columns and ``columns``."""
    return expr(f"max(struct({', '.join((*CAPTURE_ORDER, *columns))}))")


def _validation_rules() -> dict[str, Column]:
    """Return the validation predicate for each raw column, in the order that errors are reported."""
    return {
        "kind": expr("kind = 'metadata'"),
        "content": expr("content != ''"),
        "url": expr("url != ''"),
        "crawl_session": is_session(col("crawl_session")),
        "date": is_fetch_time(col("date")),
    }
