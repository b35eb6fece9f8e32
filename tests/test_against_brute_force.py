"""Compare the library with naive Python reference implementations on adversarial input. All input is synthetic."""

from __future__ import annotations

import json
import re
from random import Random

from pyspark.sql.functions import col

from pagefold.functions.urls import resolve_link
from pagefold.operators.replies import parse_replies
from tests.support import rows

ARRAY_FIELDS = ("type", "author", "href", "node", "nodeId", "date")
VALID_FIELDS = dict.fromkeys(ARRAY_FIELDS, ["a"]) | {
    "ratio": 0.5,
    "offset": 1,
    "text": "x, null",
}
SAMPLE_VALUES = (
    None,
    True,
    0,
    2**40,
    1.0,
    1e300,
    "",
    "1",
    [],
    ["a"],
    [1],
    ["a", 1],
    ["a", None],
    [["a"]],
    {},
    {"text": "a"},
)


def matches_schema(objects) -> bool:
    def has_valid_type(name, value):
        if name in ARRAY_FIELDS:
            return isinstance(value, list) and all(
                isinstance(item, str) for item in value
            )
        return type(value) in {
            "ratio": (int, float),
            "offset": (int,),
            "text": (str,),
        }.get(name, (type(value),))

    return all(
        isinstance(item, dict)
        and item.get("date") is not None
        and all(
            value is None or has_valid_type(name, value) for name, value in item.items()
        )
        for item in objects
    )


def test_single_type_mismatch_invalidates_reply(spark):
    edge_cases = [
        VALID_FIELDS | {name: value}
        for name in (*VALID_FIELDS, "other", "Text")
        for value in SAMPLE_VALUES
    ] + list(SAMPLE_VALUES)
    replies = [
        objects
        for item in edge_cases
        for objects in (
            [item],
            [VALID_FIELDS, item],
            [item, VALID_FIELDS | {"extra": [None]}],
        )
    ]
    replies_df = spark.createDataFrame(
        [(json.dumps(objects),) * 2 for objects in replies], ["content", "reply"]
    )
    expected = sorted(
        (json.dumps(objects), matches_schema(objects)) for objects in replies
    )
    assert rows(parse_replies(replies_df), "content", "objects IS NOT NULL") == expected
    assert (
        rows(parse_replies(replies_df, "href"), "content", "objects IS NOT NULL")
        == expected
    )


def remove_dot_segments(path: str) -> str:
    result = ""
    while path:
        if path.startswith("/./") or path == "/.":
            path = "/" + path[3:]
        elif path.startswith("/../") or path == "/..":
            path = "/" + path[4:]
            result = result.rpartition("/")[0]
        else:
            segment = re.match("/?[^/]*", path)[0]
            path = path[len(segment) :]
            result = result + segment
    return result


def resolve_url(base: str, link: str) -> str:
    (scheme, host, path, query), (link_scheme, link_host, link_path, link_query) = (
        re.match("(?s)([^:/?]+:)?(//[^/?]*)?([^?]*)(.*)", url).groups("")
        for url in (base, link)
    )
    if link_scheme or link_host:
        return (
            (link_scheme or scheme)
            + link_host
            + remove_dot_segments(link_path)
            + link_query
        )
    if not link_path:
        return scheme + host + path + (link_query or query)
    merged_path = (
        link_path
        if link_path.startswith("/")
        else f"{path.rpartition('/')[0]}/{link_path}"
    )
    return scheme + host + remove_dot_segments(merged_path) + link_query


def test_resolve_link_matches_rfc_3986_algorithm(spark):
    rng = Random(0)

    def random_suffix():
        return "".join(
            rng.choices(
                ("/", "/", "/", ".", "..", "a", "é \n", "?", "$1"), k=rng.randrange(7)
            )
        )

    pairs = [
        (
            f"https://h:1{random_suffix()}",
            rng.choice(("", "", "", "http://g", "//g")) + random_suffix(),
        )
        for _ in range(5000)
    ]
    resolved = spark.createDataFrame(pairs, ["base", "link"]).select(
        "*", resolve_link(col("base"), col("link"))
    )
    assert rows(resolved) == sorted(
        (base, link, resolve_url(base, link)) for base, link in pairs
    )
