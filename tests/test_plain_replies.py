"""Tests that the fast path for plain JSON replies matches the general parser. All replies are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from pagefold.functions.strict_json import is_plain_json
from pagefold.operators import replies
from tests.support import rows


def build_replies_with_date(*fields):
    return [f'[{{"date":[],{field}}}]' for field in fields]


PLAIN_REPLIES = [
    "[]",
    "[{}]",
    '[{"date": ["2010-01-02", ""], "text": null}, {"date":null}]',
    *build_replies_with_date(
        r'"text":"é\n\"\\\/é😀\ud83d, null"', '"text":""', '"text":"a","text":"b"'
    ),
    *build_replies_with_date(
        '"text":"a","text":null',
        '"href":[],"node":null',
        '"offset":-999999999999999999',
        '"ratio":3',
    ),
    *build_replies_with_date(
        '"ratio":0.1',
        '"ratio":-1.00000000000000011102',
        '"ratio":999999999999999.99999999999999999999',
    ),
    *build_replies_with_date(
        '"text":"' + r"a\n" * 50_000 + '"', '"href":[' + '"a",' * 50_000 + '"b"]'
    ),
]
NON_PLAIN_REPLIES = [
    *(
        "",
        "[",
        "[]\n",
        "[] []",
        "[null]",
        '{"date":[]}',
        '[{"date":[]},]',
        '[{"date":[]}{"date":[]}]',
    ),
    *build_replies_with_date(
        "",
        '"text":1',
        '"text":"\t"',
        r'"text":"\x"',
        "'text':'a'",
        '"href":[null]',
        '"href":["a",]',
        '"more":1',
    ),
    *build_replies_with_date(
        '"offset":1.0',
        '"offset":01',
        '"offset":9999999999999999999',
        '"ratio":"1"',
        '"ratio":1e2',
        '"ratio":-0.0',
    ),
]


@pytest.mark.parametrize("fields", [(), ("text",)])
def test_plain_json_fast_path_matches_general_parser(spark, monkeypatch, fields):
    input_df = spark.createDataFrame(
        list(enumerate([*PLAIN_REPLIES, *NON_PLAIN_REPLIES, None])),
        "content int, reply string",
    )
    plain_df = input_df.filter(
        is_plain_json(col("reply"), replies._build_reply_schema(replies._FIELD_TYPES))
    )
    assert rows(plain_df) == list(enumerate(PLAIN_REPLIES))
    fast_path_rows = rows(replies.parse_replies(input_df, *fields))
    monkeypatch.setattr(replies, "is_plain_json", lambda *_: lit(False))
    assert repr(fast_path_rows) == repr(rows(replies.parse_replies(input_df, *fields)))
