"""Filter the captures for a run by site, URL and date window."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pagefold.functions.sessions import parse_session_site
from pagefold.operators.captures import parse_captures, is_capture

STANDARD_DATES = ("2010-04-01", "2010-10-01", "2010-12-01", "2011-03-01")

# Forum archive pages duplicate threads that are already crawled.
DENIED_URL_PARTS = ("/forum/archive/",)

Sites = DataFrame | Sequence[str | None]
Dates = str | Iterable[str | date]


class DateWindow(NamedTuple):
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date


def date_windows(dates: Dates) -> list[DateWindow]:
    """Build windows between consecutive boundary dates, given as an iterable or a space-separated string."""
    days = [
        date.fromisoformat(str(day))
        for day in (dates.split() if isinstance(dates, str) else dates)
    ]
    windows = [DateWindow(*pair) for pair in pairwise(days)]
    if not windows or any(window.start >= window.end for window in windows):
        raise ValueError(
            f"expected two or more strictly rising days, got {[str(day) for day in days]}"
        )
    return windows


def window_table(spark: SparkSession, windows: Sequence[DateWindow]) -> DataFrame:
    """Return the windows as a DataFrame with ``window_from`` and ``window_to`` columns."""
    return spark.sql(
        f"SELECT inline(array({', '.join(map(_window_literal, windows))}))"
    )


def filter_sites(df: DataFrame, sites: Sites) -> DataFrame:
    """Keep rows whose site is in ``sites``, given as a list or a DataFrame with a ``line`` column.

    Names must match exactly. Null and empty names are ignored; if no names remain, all rows are kept.
    """
    return _build_site_filter(sites)(df)


def exclude_urls(df: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Drop rows whose URL contains any of the literal substrings."""
    for substring in substrings:
        df = df.filter(~col("url").contains(substring))
    return df


def filter_window(records: DataFrame, window: DateWindow) -> DataFrame:
    """Keep the raw records fetched in the window.

    ISO timestamps sort lexicographically, so the predicate needs no parsing and can be pushed down to skip row groups.
    """
    return records.filter(f"`date` >= '{window.start}' AND `date` < '{window.end}'")


def with_date_window(records: DataFrame, windows: Sequence[DateWindow]) -> DataFrame:
    """Add ``window_from`` and ``window_to`` to raw records by fetch date, dropping records outside all windows."""
    in_range = filter_window(records, DateWindow(windows[0].start, windows[-1].end))
    return (
        in_range.withColumn("window", expr(_window_lookup_sql(windows)))
        .select("*", "window.*")
        .drop("window")
    )


@dataclass(frozen=True)
class Selection:
    """The filter criteria for a run: sites, consecutive date windows and a denylist of URL substrings."""

    sites: Sites
    windows: Sequence[DateWindow]
    denied: Sequence[str] = DENIED_URL_PARTS

    @property
    def window_starts(self) -> list[date]:
        """The start date of each window."""
        return [window.start for window in self.windows]

    @property
    def period(self) -> DateWindow:
        """The date range spanning all windows."""
        return DateWindow(self.windows[0].start, self.windows[-1].end)

    def records(
        self, meta_records: DataFrame, is_valid: Column | None = None
    ) -> DataFrame:
        """Return the raw records of the selected captures, with their site and window.

        Pass a precomputed ``is_valid`` flag that identifies the captures to avoid validating the records again.
        """
        in_windows = with_date_window(
            exclude_urls(meta_records, self.denied), self.windows
        )
        valid_records = in_windows.filter(
            is_capture() if is_valid is None else is_valid
        )
        return self._keep_sites(
            valid_records.withColumn("site", parse_session_site("crawl_session"))
        )

    def captures(
        self, meta_records: DataFrame, is_valid: Column | None = None
    ) -> DataFrame:
        """Parse the selected records into typed captures with their window. A single scan covers all windows."""
        return parse_captures(
            self.records(meta_records, is_valid), "window_from", "window_to"
        )

    def landed(self, captures: DataFrame) -> DataFrame:
        """Apply the selection to stored captures partitioned by day. Partitions outside the windows are pruned."""
        with_date = exclude_urls(captures, self.denied).withColumn(
            "date", col("capture_day")
        )
        return self._keep_sites(with_date_window(with_date, self.windows).drop("date"))

    @cached_property
    def _keep_sites(self) -> Callable[[DataFrame], DataFrame]:
        return _build_site_filter(self.sites)


def _build_site_filter(sites: Sites) -> Callable[[DataFrame], DataFrame]:
    if isinstance(sites, DataFrame):
        allowlist = sites.filter("line != ''").selectExpr("line AS site")
        return (
            _build_site_filter([])
            if allowlist.isEmpty()
            else lambda df: df.join(allowlist, "site", "left_semi")
        )
    site_names = [site for site in sites if site]
    return lambda df: df.filter(col("site").isin(site_names)) if site_names else df


def _window_lookup_sql(windows: Sequence[DateWindow]) -> str:
    """Build a binary search in SQL, so that years of daily windows take only about a dozen comparisons per row."""
    if len(windows) == 1:
        return _window_literal(windows[0])
    earlier = windows[: len(windows) // 2]
    later = windows[len(windows) // 2 :]
    return f"IF(`date` < '{later[0].start}', {_window_lookup_sql(earlier)}, {_window_lookup_sql(later)})"


def _window_literal(window: DateWindow) -> str:
    return f"named_struct('window_from', DATE '{window.start}', 'window_to', DATE '{window.end}')"
