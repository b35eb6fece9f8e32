"""Tests for column expressions on hand-picked and generated values. The malformed inputs are synthetic."""

from __future__ import annotations

import re
import time
from datetime import datetime
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, to_json

from pagefold.functions import dates, html, sessions, text, urls
from pagefold.functions.strict_json import parse_strict_json
from pagefold.operators.pages import explode_html_fragments, pages
from pagefold.operators.replies import parse_replies, reply_fragments
from tests.support import rows


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict):
        df = spark.createDataFrame(pa.table({"value": list(expected)}))
        assert dict(rows(df.select("value", column_fn(col("value"))))) == expected

    return assert_outputs


def is_valid_datetime(year, month, day, time_of_day):
    try:
        return bool(datetime(year, month, day, *time_of_day))
    except ValueError:
        return False


def test_timestamp_validation_matches_python_datetime(check):
    years = (0, 4, 400, 1900, 1996, 2000, 2010, 2012, 2100)
    cases = list(product(years, range(14), range(33), [(23, 59, 59)]))
    cases += [
        (2010, 1, 1, time_of_day)
        for time_of_day in product((0, 19, 23, 24), (0, 59, 60), (0, 59, 60))
    ]
    expected = {
        "{:04}-{:02}-{:02}T{:02}:{:02}:{:02}Z".format(
            *parts[:3], *parts[3]
        ): is_valid_datetime(*parts)
        for parts in cases
    }
    check(dates.is_fetch_time, expected)
    check(
        sessions.is_session,
        {
            "a@" + ts.replace("-", "").replace(":", ""): is_valid
            for ts, is_valid in expected.items()
        },
    )


def test_session_id_parsing_and_validation(check):
    check(sessions.session_iso, {"a.example@20101201T123456Z": "2010-12-01T12:34:56Z"})
    check(
        sessions.is_session,
        dict.fromkeys(
            ("@20101201T123456Z", "a@b@20101201T123456Z", "a@20101201", "a"), False
        ),
    )


def test_normalize_date_accepts_only_valid_dates_in_supported_formats(check):
    parseable = {
        "2010-05-03T00:30:00+01:00": datetime(2010, 5, 2, 23, 30),
        " 2010-05-03 01:02:03 ": datetime(2010, 5, 3, 1, 2, 3),
        "03/05/2010 07:08": datetime(2010, 5, 3, 7, 8),
        "29/02/2012": datetime(2012, 2, 29),
        "1500-01-01": datetime(1500, 1, 1),
    }
    unparseable = (
        "31/02/2010",
        "2010-05-03T00:30:00",
        "2010-05-03 01:02",
        "3/5/2010",
        "\t2010-05-03",
        "now",
        "",
        None,
    )
    out_of_range = (
        "0000-01-01",
        "0001-01-01T00:00:00+01:00",
        "9999-12-31T23:00:00-05:00",
    )
    check(dates.normalize_date, parseable | dict.fromkeys(unparseable + out_of_range))


def test_decimal_parsing_and_tokenization(check):
    check(
        text.decimal_number,
        {" 3": 3.0, "-.5": -0.5, "1e1": 10.0}
        | dict.fromkeys(("1d", "NaN", "1e999", "2,5", "")),
    )
    check(
        text.terms,
        {
            "Café, béta_x1 ЖУК²": ["café", "be", "ta", "x1", "жук"],
            "?!": [],
            None: None,
        },
    )


def test_extracts_url_domain_and_first_path_segment(check):
    parts = {
        "https://u:p@w@WWW.www.B.example:8080/Forum/x": ("www.b.example", "Forum"),
        "http://a.example?x=/y": ("a.example", ""),
        "http://a.example/b#c/d@e": ("a.example", "b"),
        "http:///path": ("", "path"),
        "dns:a.example": (None, None),
    }
    check(urls.url_domain, {url: domain for url, (domain, _) in parts.items()})
    check(urls.url_space, {url: segment for url, (_, segment) in parts.items()})


def test_forum_markers_match_as_literal_substrings(check):
    tool_urls = {
        f"http://a.example/forum/x{marker}": False for marker in urls.FORUM_TOOL_MARKERS
    }
    near_matches = dict.fromkeys(
        ("/forum/folder-id=1", "/forum/aphp", "/forum/a.html", "/forums/PM"), True
    )
    check(urls.is_forum_url, tool_urls | near_matches | {"/Forum/1": False})


def test_resolve_link_matches_rfc_3986_examples(check):
    examples = """
        g:h g:h    g http://a/b/c/g    ./g http://a/b/c/g    g/ http://a/b/c/g/    /g http://a/g    //g http://g
        ?y http://a/b/c/d;p?y    g?y http://a/b/c/g?y    ;x http://a/b/c/;x    . http://a/b/c/    ./ http://a/b/c/
        .. http://a/b/    ../g http://a/b/g    ../.. http://a/    ../../../g http://a/g    /./g http://a/g
        /../g http://a/g    g. http://a/b/c/g.    .g http://a/b/c/.g    ..g http://a/b/c/..g    ./g/. http://a/b/c/g/
        g/../h http://a/b/c/h    g;x=1/./y http://a/b/c/g;x=1/y    g?y/../x http://a/b/c/g?y/../x    http:g http:g
    """.split()
    expected = dict(zip(examples[::2], examples[1::2], strict=True)) | {
        "": "http://a/b/c/d;p?q"
    }
    check(lambda link: urls.resolve_link(lit("http://a/b/c/d;p?q"), link), expected)


def test_strict_json_requires_single_complete_value(check):
    malformed = ("[1] x", "[1],[2]", "[1]]", "[1,]", "[NaN]", "['a']", "[1", "", None)
    expected = {" [1] ": "[1]", '{"a": 1, "a": 2}': '{"a":2}'} | dict.fromkeys(
        malformed
    )
    check(lambda value: to_json(parse_strict_json(value)), expected)


def test_extracts_page_title(check):
    valid_titles = {"<TITLE lang=x> a\n&amp;lt; b </Title><title>c</title>": "a &lt; b"}
    check(
        html.page_title,
        valid_titles
        | dict.fromkeys(("<title> </title>", "<title>open", "<titles>a</title>")),
    )


def test_utf8_decoding_replaces_maximal_ill_formed_subparts(spark):
    rng = Random(0)
    alphabet = b"A\x80\xbf\xc0\xc2\xe0\xa0\x9f\xed\xef\xf0\x90\x8f\xf4\xf5\xff"
    payloads = {bytes(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)}
    records = spark.createDataFrame(
        [(payload.hex(), "data", payload) for payload in payloads],
        ["record_id", "kind", "payload"],
    )
    decoded = dict(rows(pages(records), "content", "html"))
    assert decoded == {
        payload.hex(): payload.decode("utf-8", "replace") for payload in payloads
    }


def test_large_and_malformed_pages_are_not_truncated(spark):
    long_pages = [
        ("many", "<p>x</p>" * 20_000 + "last"),
        ("open", "<p>" + "< " * 100_000 + "last"),
    ]
    fragments = explode_html_fragments(
        spark.createDataFrame(long_pages, ["content", "html"])
    )
    last_fragments = rows(
        fragments.filter("frag_text LIKE '%last'"),
        "content",
        "frag_index",
        "length(frag_text)",
        "frag_author",
    )
    assert last_fragments == [("many", 20_000, 4, []), ("open", 0, 200_004, [])]


@pytest.mark.parametrize(
    "opener", ["<script>", "<STYLE x>", "<head>", "<!--", "<script "]
)
def test_many_unclosed_elements_are_preserved_within_time_limit(spark, opener):
    unclosed_markup = opener * (2_000_000 // len(opener)) + (
        "</script>" if opener == "<script " else ""
    )
    df = spark.createDataFrame(
        [("<head></head><!-- -->a<script></script><style></style>" + unclosed_markup,)],
        ["html"],
    )
    start = time.monotonic()
    assert (
        df.select(html.strip_hidden_markup(df.html)).first()[0] == "a" + unclosed_markup
    )
    assert time.monotonic() - start < 20


@pytest.mark.parametrize(
    "opener",
    ["<p ", '<a rel="author" ', '<meta name="description" ', "<meta ", "<title "],
)
def test_many_unterminated_tags_parse_as_text_within_time_limit(spark, opener):
    unterminated = opener * (2_000_000 // len(opener))
    df = spark.createDataFrame(
        [("open", "<p>" + unterminated), ("closed", unterminated + ">x")],
        ["content", "html"],
    )
    start = time.monotonic()
    assert (
        rows(df.select(*html.extract_header_fields(df.html).values()).toDF(*"abcd"))
        == [(None,) * 4] * 2
    )
    actual = rows(
        explode_html_fragments(df),
        "frag_text",
        "size(frag_node) + size(frag_author) <= 2",
    )
    assert actual == [(unterminated.strip(), True), ("x", True)]
    assert time.monotonic() - start < 30


def test_strips_only_closed_markup_from_pages_with_many_opening_tags(spark):
    rng = Random(0)
    tokens = [
        "<script>",
        "<script ",
        "</Script >",
        "<style>",
        "</style>",
        "<head>",
        "<header>",
        "<!--",
        "-->",
    ]
    tokens += "<>-a\0\1\2"
    samples = {
        "".join(rng.choices(rng.sample(tokens, 11), k=120)).center(5000)
        for _ in range(1500)
    }
    reference_regex = re.compile(
        r"(?is)<(?:!--.*?-->|(head|script|style)(?:\s[^>]*)?>.*?</\1\s*>)"
    )
    df = spark.createDataFrame(zip(samples), ["html"])
    actual = dict(df.select("html", html.strip_hidden_markup(df.html)).collect())
    assert actual == {sample: reference_regex.sub("", sample) for sample in samples}


def test_deduplicates_normalized_fragments_without_renumbering(spark):
    reply_json = """[{"date": ["2010-05-03", "soon"], "ratio": 1, "href": null}, {"date": [], "text": ""},
                 {"date": ["03/05/2010"], "ratio": 1.0, "href": [], "other": 1}, {"date": []}]"""
    replies = parse_replies(
        spark.createDataFrame([("c", reply_json)], ["content", "reply"])
    )
    assert rows(reply_fragments(replies), "frag_index", "frag_text") == [
        (0, None),
        (1, ""),
        (3, None),
    ]
