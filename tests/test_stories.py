from __future__ import annotations

from datetime import date
from itertools import combinations
from random import Random

import pytest

from pagefold.operators.stories import find_similar_titles, build_title_term_sets
from pagefold.plans.search import term_bursts
from tests.support import reply, rows, write_archive


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_prefix_filtering_matches_brute_force_jaccard_comparison(spark, threshold):
    rng = Random(0)
    vocabulary = [f"w{index}" for index in range(14)]
    titles = [
        set(rng.sample(vocabulary, rng.choice((0, 1, 2, 3, 7, 8, 9, 10, 13))))
        for _ in range(300)
    ]
    events = [
        (f"{index:03}", title, rng.randrange(-15, 15))
        for index, title in enumerate(titles)
    ]
    expected = [
        (id_a, id_b, len(terms_a & terms_b) / len(terms_a | terms_b))
        for (id_a, terms_a, day_a), (id_b, terms_b, day_b) in combinations(events, 2)
        if terms_a
        and abs(day_a - day_b) <= 7
        and len(terms_a & terms_b) / len(terms_a | terms_b) >= threshold
    ]
    events_df = spark.createDataFrame(
        [(event_id, " ".join(title), day) for event_id, title, day in events]
    ).selectExpr(
        "_1 AS event_id", "_2 AS title", "timestamp_seconds(_3 * 86400) AS event_date"
    )
    assert (
        rows(find_similar_titles(build_title_term_sets(events_df), threshold))
        == expected
    )
    assert any(similarity == threshold for _, _, similarity in expected)


def test_term_bursts_use_eight_week_lookback(spark, tmp_path):
    texts = [(f"Storm storm {index}", "2010-05-09T23:59:59Z") for index in range(5)]
    texts += [
        ("?", "2010-03-08"),
        ("calm", "2010-05-02"),
        ("storm", "2010-03-07"),
        ("Storm storm 0", "2011-01-01"),
    ]
    fragments = [{"text": text, "date": ["soon", day]} for text, day in texts] + [
        {"date": ["2010-05-04"]}
    ]
    archive_dir = write_archive(
        tmp_path,
        fragment_replies=[reply(1, "a", *fragments), reply(2, "b", *fragments)],
    )
    assert rows(term_bursts(spark, archive_dir)) == [
        ("storm", date(2010, 5, 3), 5, 5, 0, 2, 3.0)
    ]
