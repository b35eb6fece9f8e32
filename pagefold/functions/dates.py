"""Parse and format the dates and timestamps in archive records and pages.

Every parser validates the format first and returns null for invalid values.
Parsers never infer formats, roll over out-of-range fields, or raise in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    date_format,
    floor,
    get,
    regexp_replace,
    transform,
    unix_seconds,
    when,
    year,
)

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

_YEAR = r"(?!0000)\d{4}"
_DAY = rf"{_YEAR}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d"
_DAY_FIRST = rf"(\d\d)/(\d\d)/({_YEAR})"

# Supported formats for dates found in pages.
_PAGE_DATE_PATTERNS = (
    rf"{_DAY}T{_CLOCK}(?:Z|[+-]\d\d:\d\d)",
    rf"{_DAY} {_CLOCK}",
    _DAY,
    rf"{_DAY_FIRST} \d\d:\d\d",
    _DAY_FIRST,
)


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(rf"^{_DAY}\z"), text.try_cast("date"))


def utc_time_pattern(dash: str = "-", colon: str = ":") -> str:
    """Build a regex that matches only valid ``yyyy-MM-ddTHH:mm:ssZ`` timestamps, using the given separators.

    Every job validates two timestamps per metadata record, and a regex match costs a third as much as parsing.
    """
    common_days = rf"(?:0[1-9]|1[0-2]){dash}(?:0[1-9]|1\d|2[0-8])"
    month_ends = rf"(?:0[13-9]|1[0-2]){dash}(?:29|30)|(?:0[13578]|1[02]){dash}31"
    multiple_of_four = "(?:0[48]|[2468][048]|[13579][26])"
    leap_day = rf"(?:\d\d{multiple_of_four}|{multiple_of_four}00){dash}02{dash}29"
    time_of_day = rf"(?:[01]\d|2[0-3]){colon}[0-5]\d{colon}[0-5]\d"
    return rf"(?:{_YEAR}{dash}(?:{common_days}|{month_ends})|{leap_day})T{time_of_day}Z"


def is_fetch_time(text: Column) -> Column:
    """Return whether the text is a valid timestamp in the crawlers' strict ``yyyy-MM-ddTHH:mm:ssZ`` format."""
    return text.rlike(rf"^{utc_time_pattern()}\z")


def parse_fetch_time(text: Column) -> Column:
    """Parse a fetch timestamp, returning null unless it passes ``is_fetch_time``."""
    return when(is_fetch_time(text), text.try_cast("timestamp"))


def normalize_date(text: Column) -> Column:
    """Parse an ISO or day-first page date into a timestamp, defaulting to UTC and midnight."""
    matches_format = text.rlike(rf"^ *(?:{'|'.join(_PAGE_DATE_PATTERNS)}) *\z")
    timestamp = regexp_replace(text, _DAY_FIRST, "$3-$2-$1").try_cast("timestamp")
    # A time zone offset can shift a timestamp outside the four-digit year range.
    return when(
        matches_format
        & (~text.rlike("0001-|9999-") | year(timestamp).between(1, 9999)),
        timestamp,
    )


def parse_timestamps(texts: Column) -> Column:
    """Parse an array of date strings into timestamps, dropping invalid values and preserving order."""
    return array_compact(transform(texts, normalize_date))


def first_readable_date(texts: Column) -> Column:
    """Return the first parseable date in an array, which is not necessarily the earliest."""
    return get(parse_timestamps(texts), 0)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ``."""
    return date_format(timestamp, ISO_FORMAT)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def hours_since_epoch(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch. The result is monotonically non-decreasing."""
    return floor(unix_seconds(timestamp) / 3600)
