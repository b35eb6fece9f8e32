"""Validate and parse crawl session names of the form ``site@yyyyMMddTHHmmssZ``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index

from pagefold.functions.dates import utc_time_pattern


def is_session(session: Column) -> Column:
    """Return whether the name consists of a site and a valid timestamp separated by a single ``@``."""
    return session.rlike(rf"^[^@]++@{utc_time_pattern(dash='', colon='')}\z")


def parse_session_site(session: Column | str) -> Column:
    """Extract the crawled site from a session name."""
    return substring_index(session, "@", 1)


def session_iso(session: Column | str) -> Column:
    """Format the start time in a valid session name as ``yyyy-MM-ddTHH:mm:ssZ``."""
    return regexp_replace(
        substring_index(session, "@", -1), "^(....)(..)(..T..)(..)", "$1-$2-$3:$4:"
    )


def parse_session_time(session: Column | str) -> Column:
    """Parse the start timestamp from a valid session name."""
    return session_iso(session).try_cast("timestamp")
