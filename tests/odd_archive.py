"""A small synthetic test archive with many ties, duplicates, nulls and malformed records."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from hashlib import sha256
from random import Random

from tests.support import body, fetch

SITES = ("zorvanel.example", "b.example", "B.EXAMPLE", "c.example")
URLS = (
    "http://www.zorvanel.example/",
    "http://www.zorvanel.example/#top",
    "http://www.zorvanel.example/forum/one.html",
    "http://zorvanel.example/forum/one.html",
    "http://www.zorvanel.example/forum/two.html",
    "http://www.zorvanel.example/forum/archive/one.html",
    "http://www.zorvanel.example/forum/login.php",
    "https://u:p@w@WWW.www.B.example:8080/forum/Ünï;x?q=/a#b/c",
    "http://b.example",
    "http://b.example/",
    "http://b.example?x=/",
    "http://c.example/a/./b/../c?x",
    "http://c.example/a/d",
    "http:///nohost",
    "dns:/forum/c.example",
)
LINKS = (
    *URLS,
    "",
    "#a",
    "?p=2",
    "/",
    "..",
    "../../x/./y/..",
    "d",
    "//b.example/",
    "/a//../d",
    "mailto:a@b",
    " x y",
)
DATES = (
    "2010-05-03",
    "2010-05-03T00:00:00Z",
    " 2010-05-04 10:00:00 ",
    "2010-05-03T00:30:00+01:00",
    "2010-05-09T23:30:00-05:30",
    "05/05/2010 07:08",
    "06/05/2010",
    "01/09/2009",
    "1969-12-31T23:59:59Z",
    "2030-01-01",
    "31/02/2010",
    "2010-5-3",
    "yesterday",
    "",
)
BAD_FETCH_TIMES = (
    "2010-02-29T00:00:00Z",
    "2010-05-01T24:00:00Z",
    "2010-05-01T00:00:00Z\n",
    "2010-05-01",
)
WORDS = (
    "Alpha",
    "alpha",
    "béta",
    "béta",
    "ЖУК",
    "x1",
    "🙂",
    "a;b",
    '"q"',
    "line\nbreak",
    " ",
    "",
)
TITLES = (
    "alpha x1 ЖУК b",
    "b ЖУК, x1 ALPHA",
    "alpha x1 жук",
    " alpha;\n&amp;lt; béta ",
    "?!",
    " ",
)
MARKUP = (
    "<p>same</p>",
    "<P CLASS='x'>two \r\n words&nbsp;&amp;amp; 🙂<BR/>",
    '<div><a REL="author" ID="m1" href="/u?a=1&amp;b">Ann  &quot;A&quot;</a> <time datetime="2010-05-04">then</div>',
    '<li><time datetime="2009-01-01"></time></li>',
    '<td><b rel="author"> </b><i data-id="7" datetime="soon" href="">x</i> href="no" <time datetime="03/05/2010">',
    '<script>var t="</p><!--";</script>',
    "<!-- <p>hidden</p> -->",
    "<style>never closed",
    "<header><H1>Head<b>line</h1></header>",
    "<pre>1 < 2 < 3",
    '<META CONTENT=" about\tthis " NAME="Description"><meta name="description" content="second">',
    "<meta name='publisher' content='single'><meta name=\"publisher\" content=\"\">",
    '<meta\nname="publisher" content="A &amp; B">',
    '<meta property="article:published_time" content="02/05/2010 01:02" />',
)
BROKEN_REPLIES = (
    None,
    "",
    "[]",
    "null",
    '{"date": []}',
    '[{"date": []}] trailing',
    '[{"date": [], "text": "cut',
    '[{"date": [], "text": "fine"}, null]',
    '[{"date": [], "text": "fine"}, {"text": "no date list"}]',
    '[{"date": [], "text": 5}]',
    '[{"date": [], "offset": 1.5}]',
    '[{"date": [], "ratio": "0.5", "other": 1}]',
    '[{"date": [], "href": ["/", null]}]',
    '[{"date": [], "author": "Ann"}]',
)
CONFIG = {
    "metaPath": "m",
    "dataPath": "d",
    "filePath": "../same",
    "partitionSize": 7,
    "dates": "2009-01-01 2010-01-01 2010-10-01 2011-01-01",
}
CONFIG_CHANGES = (
    {"type": None, "urlFilter": ["b.example", "b.example", "", "zorvanel.example"]},
    {"type": "events", "urlFilter": None, "url": 5, "other": {"type": 1}},
    {"type": "meta", "url": "http://www.zorvanel.example/forum/archive/one.html"},
    {"type": 1},
    {"type": "meta", "url": ""},
    {"dates": "2010-01-01  2010-02-01"},
    {"dates": "2010-01-01 2010-02-01 "},
    {"dates": ["2010-01-01", "2010-02-01"]},
    {"partitionSize": "5"},
    {"partitionSize": 5.5},
    {"partitionSize": True},
    {"urlFilter": ["a", None]},
    {"urlFilter": [1]},
    {"dataPath": 3},
)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every archive table, keyed by table name."""
    rng = Random(seed)
    # Content ids such as c1 and c11 cause document id collisions between different fragments.
    content_ids = [f"c{index}" for index in range(36)] + [
        sha256(b"").hexdigest(),
        sha256(b"<p>sound").hexdigest(),
    ]
    records = [_random_record(rng, content_ids) for _ in range(700)]
    pages = [_random_page(rng) for _ in range(12)]
    site_lines = ["zorvanel.example", "b.example", "b.example", " c.example", "", None]
    configs = [
        *(json.dumps(CONFIG | overrides) for overrides in CONFIG_CHANGES),
        "[]",
        "{} x",
        None,
    ]
    return {
        "meta_records": rng.sample(records + rng.choices(records, k=100), k=800),
        "data_records": _random_bodies(rng, content_ids),
        "fragment_replies": _random_replies(rng, content_ids),
        "delivery_lines": _random_deliveries(rng, records, content_ids),
        "site_list": _numbered("line_no", "line", site_lines),
        "search_topics": _numbered(
            "topic_id",
            "phrase",
            ["ALPHA, alpha", "жук x1", "жук x1", "ta", "?", None, "none"],
        ),
        "job_configs": [
            {"config_name": f"config {index}", "body": text}
            for index, text in enumerate(configs)
        ],
        "pages": [
            {
                "page_id": index,
                "url": rng.choice((None, *URLS)),
                "html": rng.choice((None, "", *pages)),
            }
            for index in range(30)
        ],
        "page_labels": [
            {
                "label_id": index,
                "content": rng.choice(content_ids),
                "genre": rng.choice(("thread", "form", None)),
            }
            for index in range(40)
        ],
    }


def _numbered(index_column: str, value_column: str, values: list) -> list[dict]:
    return [
        {index_column: index, value_column: value} for index, value in enumerate(values)
    ]


def _random_record(rng: Random, content_ids: list[str]) -> dict:
    day = datetime.fromisoformat(
        rng.choice(
            ("2010-04-01", "2010-05-05", "2010-10-01", "2010-12-01", "2011-03-01")
        )
    )
    fetch_time = day + timedelta(
        seconds=rng.choice((-1, 0, 0, 1, 1800, 3599, 3600, 7200, 10801, 86400, 200000))
    )
    session_start = day - timedelta(hours=rng.choice((0, 1, 30)))
    url = rng.choice(URLS + URLS[:1] * 6)
    is_dead_url = url in URLS[-3:] and fetch_time > datetime(2010, 10, 1)
    fields = {
        "content": rng.choice(content_ids[:3] * 10 + content_ids),
        "url": url,
        "date": f"{fetch_time:%Y-%m-%dT%H:%M:%SZ}",
        "crawl_session": f"{rng.choice(SITES)}@{session_start:%Y%m%dT%H%M%SZ}",
        "active": (
            "0" if is_dead_url else rng.choice(("1",) * 7 + ("0", " 1", "true", None))
        ),
        "corpus": rng.choice(("a", "*", "", None)),
        "type": rng.choice(("text/html", " TEXT/HTML ;charset=x", ";", None)),
        "client_country": rng.choice(("FR", None)),
        "client_lang": rng.choice(("fr", "", None)),
        "level": rng.choice(
            ("2", " 3 ", "-.5", "1e1", "4.", "1d", "NaN", "1e999", "2,5", "", None)
        ),
    }
    invalid_overrides = (
        {"kind": rng.choice(("header", "Metadata", None))},
        {
            rng.choice(("content", "url", "date", "crawl_session")): rng.choice(
                ("", None)
            )
        },
        {"date": rng.choice(BAD_FETCH_TIMES)},
        {
            "crawl_session": rng.choice(
                (
                    "a@b@20100101T000000Z",
                    "@20100101T000000Z",
                    "b.example@20101301T000000Z",
                )
            )
        },
    )
    return fetch(
        **fields | (rng.choice(invalid_overrides) if rng.random() < 0.12 else {})
    )


def _random_page(rng: Random) -> str:
    title = rng.choice(
        (f"<TITLE lang=x>{rng.choice(TITLES)}</title >",) * 7
        + ("<title>never closed", "")
    )
    body_html = "".join(rng.choices(MARKUP, k=rng.choice((0, 4, 8, 30))))
    return f"<html><head>{title}</head><body>{body_html}</body>{rng.choice(('</HTML>', ''))}"


def _random_bodies(rng: Random, content_ids: list[str]) -> list[dict]:
    bodies = [
        body(content_ids[-2], b""),
        body(content_ids[-1], "<p>sound"),
        body("orphan", "<p>x"),
        body("c35", "x", None),
    ]
    for content_id in content_ids[:34]:
        page = _random_page(rng).encode()
        payload_variants = (
            page,
            page[: len(page) // 2],
            page.replace(b"s", b"\xe9"),
            page + b"\xf0\x9f\xed\xa0\x80",
            b"",
            None,
        )
        bodies += [
            body(content_id, payload)
            for payload in (page, *rng.sample(payload_variants, k=rng.randrange(4)))
        ]
    return rng.sample(bodies, k=len(bodies))


def _random_fragment(rng: Random) -> dict:
    fields = {
        "type": rng.choice((["post"], ["menu", "link"], [])),
        "author": rng.sample(("Ann", "ann", "Bo", "Émile", ""), k=rng.randrange(3)),
        "href": rng.choices(LINKS, k=rng.randrange(3)),
        "node": ["p"],
        "nodeId": rng.choice(([], ["m1"])),
        "ratio": rng.choice((1, 0.25, 1e-7)),
        "offset": rng.randrange(3),
        "text": " ".join(rng.choices(WORDS, k=rng.randrange(4))),
        "extra": {"text": [1]},
    }
    sampled_fields = {
        name: rng.choice((value,) * 9 + (None,))
        for name, value in fields.items()
        if rng.random() < 0.9
    }
    return sampled_fields | {"date": rng.choices(DATES, k=rng.randrange(3))}


def _random_replies(rng: Random, content_ids: list[str]) -> list[dict]:
    fragment_pool = [_random_fragment(rng) for _ in range(120)]
    replies = [
        (content_id, json.dumps(rng.choices(fragment_pool, k=rng.choice((3, 14, 30)))))
        for content_id in content_ids[:33]
    ]
    replies += [
        ("c1", json.dumps(fragment_pool[:14])),
        (None, json.dumps(fragment_pool[:2])),
    ]
    replies += zip(content_ids[18:], BROKEN_REPLIES, strict=False)
    rows = [
        {"reply_id": reply_id, "content": content_id, "reply": text}
        for reply_id, (content_id, text) in enumerate(replies)
    ]
    return rng.sample(rows, k=len(rows))


def _random_deliveries(
    rng: Random, existing_records: list[dict], content_ids: list[str]
) -> list[dict]:
    records = rng.sample(existing_records, k=15) + [
        _random_record(rng, [*content_ids, "new1", "new2"] * 2) for _ in range(60)
    ]
    records.append(fetch("delivered only"))
    lines = [
        json.dumps(
            {
                "record_id": record["record_id"],
                "kind": record["kind"],
                "metadata": record,
            }
        )
        for record in records
    ]
    lines += rng.choices(lines, k=20) + [
        None,
        "",
        "  ",
        "\t",
        "[]",
        lines[0][:40],
        lines[0] + "}",
    ]
    invalid_overrides = (
        {"record_id": ""},
        {"record_id": 1},
        {"metadata": None},
        {"metadata": []},
        {"metadata": {"level": 2}},
    )
    lines += [
        json.dumps(
            {"record_id": "r", "kind": "metadata", "metadata": fetch()} | override
        )
        for override in invalid_overrides
    ]
    shuffled = enumerate(rng.sample(lines, k=len(lines)))
    return [
        {"line_id": line_id, "delivery_no": rng.randrange(1, 3), "line": line}
        for line_id, line in shuffled
    ]
