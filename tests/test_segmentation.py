"""Tests for DOM-based page segmentation. The forum posts are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from pagefold.operators.segmentation import segment_pages
from pagefold.plans.indexing import index_fragments_by_structure
from pagefold.plans.parsing import segment_pages_by_structure
from pagefold.plans.run import Fragmenter, Run
from pagefold.plans.sql import compose_query
from tests.support import body, fetch, query, rows, write_archive

BYLINE_TEMPLATE = '<a rel="author">{}</a> <time datetime="2010-05-03"></time>'
EXPECTED_DATES = [datetime(2010, 5, 3)]


def test_posts_keep_author_date_and_text_together_in_any_layout(spark):
    layouts = {
        "flat": "<div><p>{}</p><p>first<br>more</p></div><div><p>{}</p><p>second</div>",
        "nested": "<div><div><div>{}</div></div><div>first<p>more</div></div><div><div>{}</div><div>second</div></div>",
        "table": "<table><TR><TD>{}</TD><TD>first<P>more</TD></TR><TR><TD>{}</TD><TD>second</TD></TR></table>",
    }
    page_template = "<nav><ul><li>Home</li><li>Help</li></ul></nav><div><h1>Topic</h1>{}</div><footer><p>by<p>us</footer>"
    pages = [
        (
            name,
            page_template.format(
                posts.format(*map(BYLINE_TEMPLATE.format, ("Ann", "Bo")))
            ),
        )
        for name, posts in layouts.items()
    ]
    segments_df = segment_pages(spark.createDataFrame(pages, ["content", "html"]))
    expected = [
        ("menu", [], [], "Home Help"),
        ("title", [], [], "Topic"),
        ("post", ["Ann"], EXPECTED_DATES, "Ann first more"),
        ("post", ["Bo"], EXPECTED_DATES, "Bo second"),
        ("footer", [], [], "by us"),
    ]
    assert rows(
        segments_df,
        "content",
        "frag_index",
        "frag_type[0]",
        "frag_author",
        "frag_date",
        "frag_text",
    ) == [
        (name, index, *segment)
        for name in layouts
        for index, segment in enumerate(expected)
    ]


def test_post_is_single_segment_at_any_nesting_depth(spark):
    def wrap_in_divs(inner_html, depth):
        return "<div>" * depth + inner_html + "</div>" * depth

    cell = (
        "<td><table><tr><td><table><tr><td>{}</td></tr></table></td></tr></table></td>"
    )
    layouts = {
        f"{depth:04}": f"<div>{wrap_in_divs('{}', depth)}{wrap_in_divs('text', depth)}</div>"
        for depth in (4, 10, 50, 5000)
    }
    layouts["tables"] = f"<table><tr>{cell}{cell.format('text')}</tr></table>"
    pages = [
        (
            name,
            "".join(
                post.format(BYLINE_TEMPLATE.format(author)) for author in ("Ann", "Bo")
            ),
        )
        for name, post in layouts.items()
    ]
    pages.append(
        ("unbalanced", "</div></div>" + pages[0][1].removesuffix("</div>" * 3))
    )
    segments_df = segment_pages(spark.createDataFrame(pages, ["content", "html"]))
    assert rows(
        segments_df, "content", "frag_type[0]", "frag_author", "frag_date", "frag_text"
    ) == [
        (name, "post", [author], EXPECTED_DATES, f"{author} text")
        for name, _ in pages
        for author in ("Ann", "Bo")
    ]


@pytest.mark.parametrize("archive", ["odd_archive", "sample_archive", "empty_archive"])
def test_segments_contain_all_visible_text_once_and_in_order(spark, request, archive):
    archive_dir = request.getfixturevalue(archive)
    texts = {}
    for content, _, text in rows(
        segment_pages_by_structure(spark, archive_dir),
        "content",
        "frag_index",
        "frag_text",
    ):
        texts.setdefault(content, []).append(text)
    full_text_sql = compose_query(
        "SELECT content, string_agg(frag_text, ' ' ORDER BY frag_index) FROM fragment_texts GROUP BY ALL"
    )
    assert {content: " ".join(parts) for content, parts in texts.items()} == dict(
        query(archive_dir, full_text_sql)[1]
    )


def test_posts_match_segmentation_service_output(spark, sample_archive):
    _, expected = query(
        sample_archive,
        compose_query(
            r"""SELECT content, frag_author[1], frag_date[1], regexp_extract(frag_text, '([a-z]{4,})\W*$', 1)
                    FROM reply_fragments JOIN decoded_pages USING (content)
                    WHERE valid_utf8 AND frag_type[1] IN ('post', 'comment') AND frag_text IS NOT NULL
                        AND len(frag_author) > 0 AND len(frag_date) > 0"""
        ),
    )
    posts_df = segment_pages_by_structure(spark, sample_archive).filter(
        "frag_type[0] = 'post'"
    )
    text_by_key = {}
    for *key, text in rows(
        posts_df, "content", "get(frag_author, 0)", "get(frag_date, 0)", "frag_text"
    ):
        text_by_key[tuple(key)] = text_by_key.get(tuple(key), "") + text
    matches = [
        tuple(key) in text_by_key and word in text_by_key[tuple(key)]
        for *key, word in expected
    ]
    assert len(matches) > 500 and sum(matches) >= 0.95 * len(matches)


@pytest.mark.parametrize("parse_partitions", [None, 3])
def test_run_with_structure_fragmenter_indexes_and_dates_whole_posts(
    spark, tmp_path, parse_partitions
):
    page = f"<head><title>Topic</title></head><div><p>{BYLINE_TEMPLATE.format('Ann')}</p><p>first</p></div>"
    bodies = [body("thread", page), body("blank", "<p></p>")]
    archive_dir = write_archive(
        tmp_path, meta_records=[fetch("thread"), fetch("blank")], data_records=bodies
    )
    run = replace(
        Run.over(spark, archive_dir, fragmenter=Fragmenter.STRUCTURE),
        parse_partitions=parse_partitions,
    )
    assert rows(run.documents()) == rows(
        index_fragments_by_structure(spark, archive_dir)
    )
    assert rows(run.documents(), "id", "frag_text", "frag_date_level") == [
        ("thread0", "Ann first", "1")
    ]
    assert rows(run.events(), "title", "event_date") == [("Topic", *EXPECTED_DATES)]
