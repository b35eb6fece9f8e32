"""Metrics collected while a job writes, and the report stored with its output."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from pagefold.locations import Location

REPORT_FILE = "_report.json"

_log = logging.getLogger(__name__)


class ObservedCounts:
    """Counts collected by an ``Observation`` during an action, without a second pass over the data.

    Run the action on ``rows``, then call ``counts``. The counts are exact if no shuffle follows; upstream
    of a shuffle, rows that are recomputed after an executor is lost are counted again.
    """

    def __init__(self, rows: DataFrame, **aggregates: str) -> None:
        self._names = list(aggregates)
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation,
            *(expr(sql).alias(name) for name, sql in aggregates.items()),
        )

    def counts(self) -> dict[str, Any]:
        """Return the value of each aggregate, or 0 if no rows were observed."""
        try:
            observed = self._observation.get
        except Py4JJavaError as error:
            # Spark prunes a subplan that turns out to be empty, and then cannot convert its metrics.
            if "toPyRow" not in error.errmsg:
                raise
            observed = {}
        return {
            name: 0 if observed.get(name) is None else observed[name]
            for name in self._names
        }


def write_report(spark: SparkSession, folder: str, report: Mapping[str, Any]) -> None:
    """Log a job's metrics and write them to its output folder, in a JSON file that table readers skip."""
    text = json.dumps(report, default=str, sort_keys=True)
    _log.info("%s: %s", folder, text)
    Location(spark, f"{folder}/{REPORT_FILE}").write_text(text + "\n")


def count_by_window(
    rows: DataFrame, windows: Sequence[date], **aggregates: str
) -> dict[date, dict[str, int]]:
    """Compute the aggregates for the windows with the given start dates, using 0 for empty windows."""
    aggregated = rows.groupBy("window_from").agg(
        *(expr(sql).alias(name) for name, sql in aggregates.items())
    )
    counts_by_window = {row.window_from: row.asDict() for row in aggregated.collect()}
    return {
        start: {
            name: counts_by_window.get(start, {}).get(name) or 0 for name in aggregates
        }
        for start in windows
    }


def read_window_counts(spark: SparkSession, folder: str) -> dict[str, dict[str, int]]:
    """Read the counts in a folder's report, keyed by window start date."""
    report_file = Location(spark, f"{folder}/{REPORT_FILE}")
    return (
        json.loads(report_file.read_text() or "{}").get("windows", {})
        if report_file.exists()
        else {}
    )


def upsert_window_counts(
    spark: SparkSession,
    folder: str,
    counts: Mapping[date, Mapping[str, int]],
    **extra: Any,
) -> None:
    """Upsert per-window counts into a folder's report, keeping other windows and recomputing the totals over all."""
    windows = read_window_counts(spark, folder) | {
        str(start): metrics for start, metrics in counts.items()
    }
    metric_names = {name for metrics in windows.values() for name in metrics}
    totals = {
        name: sum(metrics.get(name, 0) for metrics in windows.values())
        for name in metric_names
    }
    write_report(spark, folder, totals | {"windows": windows} | extra)
