"""URL parsing, forum thread detection and link resolution."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substring_index,
    when,
)

from pagefold.functions.binding import let

# Substrings that identify forum utility pages (profiles, login, editors), as opposed to threads.
FORUM_TOOL_MARKERS = (
    "/forum/profil",
    "/forum/list",
    "/forum/login.php",
    "/forum/admin",
    "/forum/posting",
    "/forum/mods",
    "/forum/pm",
    "folder_id=",
    "forum/register",
    "forum/addon",
    "forum/control",
    "forum/read",
    "forum/login",
    "forum/edit",
    "forum/follow",
    "-quote",
    ".html?",
    ".php",
)

_SCHEME = r"^[A-Za-z]+://"
_HOST = _SCHEME + r"(?:[^/?#]*@)?(?i:www\.)?([^/?#]*?)(?::\d+)?(?:[/?#]|\z)"
_ORIGIN_PATH_QUERY = r"(?s)^([^:/?]+:(?://[^/?]*)?)([^?]*)(.*)"


def url_domain(url: Column) -> Column:
    """Return the lowercase host, stripping user info, port and one leading ``www.``; null if ``://`` is missing."""
    return when(url.rlike(_SCHEME), lower(regexp_extract(url, _HOST, 1)))


def url_key(url: Column) -> Column:
    """Build a canonical, lowercase SURT-style key that sorts by domain, e.g. ``example,ab)/path?query``."""
    domain, path = url_domain(url), regexp_extract(
        url, _SCHEME + r"[^/?#]*/?([^#]*)", 1
    )
    key = concat(array_join(reverse(split(domain, r"\.")), ","), lit(")/"), lower(path))
    return when(domain != "", key).otherwise(lower(url))


def url_space(url: Column) -> Column:
    """Return the site section (the first path segment); empty at the root and null if ``://`` is missing."""
    return when(
        url.rlike(_SCHEME), regexp_extract(url, _SCHEME + r"[^/?#]*/([^/?#]*)", 1)
    )


def is_forum_url(url: Column) -> Column:
    """Return whether the URL is a forum thread: it contains ``/forum`` and is not a utility page."""
    return url.contains("/forum") & ~url.rlike(
        "|".join(map(re.escape, FORUM_TOOL_MARKERS))
    )


def is_web_url(url: Column) -> Column:
    """Return whether the URL starts with ``http://`` or ``https://``."""
    return url.startswith("http://") | url.startswith("https://")


def is_front_page(url: Column) -> Column:
    """Return whether the URL is a site root: it ends at its third slash and has no query string."""
    return url.rlike(r"^(?:[^/?]*/){3}\z")


def without_anchor(url: Column | str) -> Column:
    """Strip the anchor (everything from the first ``#``) from the URL."""
    return substring_index(url, "#", 1)


def resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL (RFC 3986, section 5.2).

    Neither argument may contain an anchor. Only dot segments are normalized. Case, ports and
    percent-encoding are preserved because the archive compares URLs exactly.
    """
    origin = regexp_extract(base_url, _ORIGIN_PATH_QUERY, 1)
    base_dir = regexp_extract(base_url, r"^[^:]+://[^/?]*/([^?]*/)", 1)
    absolute_url = (
        when(link.startswith("//"), concat(substring_index(base_url, "//", 1), link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.rlike(r"^[^:/?]+:"), link)
        .otherwise(concat(origin, lit("/"), base_dir, link))
    )
    return (
        when(link == "", base_url)
        .when(link.startswith("?"), concat(substring_index(base_url, "?", 1), link))
        .otherwise(let(absolute_url, _remove_dot_segments))
    )


def _remove_dot_segments(url: Column) -> Column:
    origin, path, query = (
        regexp_extract(url, _ORIGIN_PATH_QUERY, group) for group in (1, 2, 3)
    )
    # A path ending in a dot segment refers to a directory, so add a trailing slash first.
    segments = regexp_extract_all(
        regexp_replace(path, r"/\.\.?\z", "$0/"), lit("/[^/]*"), 0
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(concat(acc, segment))
        )

    normalized_url = concat(origin, aggregate(segments, lit(""), apply_segment), query)
    return when(url.contains("/.") & path.startswith("/"), normalized_url).otherwise(
        url
    )
