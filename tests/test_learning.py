"""Tests for model quality on holdout data and for data leakage."""

from __future__ import annotations

from collections import Counter
from random import Random
from statistics import median

import pyarrow.parquet as pq
import pytest

from pagefold.archive import Archive
from pagefold.learning.page_change import build_change_examples
from pagefold.learning.topics import TopicSettings, compute_topic_distributions
from pagefold.plans import learning
from pagefold.plans.sql import compose_query
from tests.support import body, fetch, query, reply, load_report, rows, write_archive


def table(archive_dir, table_name):
    return pq.read_table(f"{archive_dir}/{table_name}.parquet").to_pylist()


def compute_holdout_accuracy(scored_df):
    pairs = rows(
        scored_df.filter("held_out AND label IS NOT NULL"), "label", "predicted"
    )
    majority_count = max(Counter(label for label, _ in pairs).values())
    return sum(label == predicted for label, predicted in pairs) / len(
        pairs
    ), majority_count / len(pairs)


def test_page_genre_model_beats_majority_baseline_without_label_leakage(
    spark, sample_archive, tmp_path, output
):
    scored_df = learning.learn_page_genres(spark, sample_archive, output)
    accuracy, baseline_accuracy = compute_holdout_accuracy(scored_df)
    assert accuracy >= baseline_accuracy + 0.2
    assert load_report(output)["accuracy"] == pytest.approx(accuracy)

    labels = table(sample_archive, "page_labels")
    relabelled = [
        row | {"genre": "other"} if row["content"][-1] in "0123" else row
        for row in labels
    ]
    relabelled_dir = write_archive(
        tmp_path,
        page_labels=relabelled,
        data_records=table(sample_archive, "data_records"),
    )
    assert rows(
        learning.learn_page_genres(spark, relabelled_dir).drop("label")
    ) == rows(scored_df.drop("label"))


def test_fragment_type_model_meets_accuracy_thresholds(spark, sample_archive, output):
    scored_df = learning.learn_fragment_types(spark, sample_archive, output)
    assert compute_holdout_accuracy(scored_df)[0] >= 0.85
    assert load_report(output)["by_label"]["menu"]["accuracy"] >= 0.9
    _, fragments = query(
        sample_archive,
        compose_query("SELECT content, frag_index, frag_type[1] FROM reply_fragments"),
    )
    assert (
        rows(
            scored_df.filter("predicted IS NOT NULL"), "content", "frag_index", "label"
        )
        == fragments
    )


def test_predictions_are_null_without_labels(spark, tmp_path):
    archive_dir = write_archive(tmp_path, data_records=[body("c9", "<p>x")])
    assert rows(learning.learn_page_genres(spark, archive_dir)) == [
        ("c9", None, False, None)
    ]


def test_single_class_training_data_yields_constant_predictions(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path,
        data_records=[body("c9", "<p>x"), body("c0", "no tags")],
        page_labels=[{"label_id": 1, "content": "c9", "genre": "form"}],
        meta_records=[
            fetch(date=f"{year}-05-01T00:00:00Z") for year in (2009, 2010, 2011)
        ],
    )
    assert (
        rows(learning.learn_page_genres(spark, archive_dir), "predicted")
        == [("form",)] * 2
    )
    assert rows(
        learning.predict_page_change(spark, archive_dir), "changed", "probability"
    ) == [(False, 0.0)]


def test_date_estimates_beat_capture_date_baseline(spark, sample_archive, output):
    _, ground_truth = query(
        sample_archive,
        compose_query(
            """SELECT content, frag_index, date_level = 1, first_captured, best_date FROM dated_fragments
                   WHERE date_level > 1 OR frag_text_id[-1] IN ('0', '1', '2', '3')"""
        ),
    )
    estimates = rows(learning.estimate_fragment_dates(spark, sample_archive, output))
    assert [row[:4] for row in estimates] == [row[:4] for row in ground_truth]
    assert all(estimate <= captured_at for *_, captured_at, estimate in estimates)
    holdout = [
        (row[3], row[4], truth_row[4])
        for row, truth_row in zip(estimates, ground_truth, strict=True)
        if row[2]
    ]
    median_error = median(
        abs(estimate - true_date) for _, estimate, true_date in holdout
    )
    assert median_error <= 0.1 * median(
        abs(captured_at - true_date) for captured_at, _, true_date in holdout
    )
    assert load_report(output)["median_error"] == pytest.approx(
        median_error.total_seconds(), rel=0.1
    )


def test_holdout_dates_do_not_leak_into_estimates(spark, tmp_path):
    def estimate_dates(archive_name, is_backdated):
        years = (2001 if is_backdated(day) else 2009 for day in range(24))
        posts = [
            {"text": f"post {day}", "date": [f"{year}-01-{day + 1:02}"]}
            for day, year in enumerate(years)
        ]
        replies = [reply(1, "c", {"text": "top"}, *posts, {"text": "end"})]
        archive_dir = write_archive(
            tmp_path / archive_name,
            meta_records=[fetch()],
            data_records=[body("c", "x")],
            fragment_replies=replies,
        )
        return rows(
            learning.estimate_fragment_dates(spark, archive_dir),
            "frag_index",
            "held_out",
            "estimated_date",
        )

    original = estimate_dates("original", lambda day: False)
    holdout_days = {index - 1 for index, is_held_out, _ in original if is_held_out}
    assert (
        holdout_days and estimate_dates("moved", holdout_days.__contains__) == original
    )


def test_page_change_model_meets_auc_threshold(spark, sample_archive, output):
    predictions = rows(learning.predict_page_change(spark, sample_archive, output))
    _, visits = query(
        sample_archive,
        compose_query("""SELECT url, captured_at,
                       min(content) <> lag(min(content)) OVER (PARTITION BY url ORDER BY captured_at) c
                   FROM captures WHERE active GROUP BY url, captured_at
                   QUALIFY c IS NOT NULL AND captured_at >= '2011-01-01'"""),
    )
    assert [row[:3] for row in predictions] == visits
    pos_scores, neg_scores = (
        [row[3] for row in predictions if row[2] is label] for label in (True, False)
    )
    auc = sum((a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores) / (
        len(pos_scores) * len(neg_scores)
    )
    assert auc >= 0.7
    assert load_report(output)["area_under_curve"] == pytest.approx(auc, abs=1e-12)


def test_change_features_do_not_leak_current_or_future_visits(spark, tmp_path):
    def build_features(contents):
        records = [
            fetch(content, date=f"2010-05-1{day}T00:00:00Z")
            for day, content in enumerate(contents)
        ]
        captures_df = Archive(
            spark, write_archive(tmp_path / contents, meta_records=records)
        ).captures()
        return rows(build_change_examples(captures_df), "captured_at", "features")[:4]

    assert build_features("abbcc") == build_features("abbcdefg")


def test_topic_model_recovers_synthetic_topics(spark):
    rng = Random(0)
    texts = [
        (topic, [f"{topic}{rng.randrange(20)}" for _ in range(15)])
        for topic in ("sea", "sky") * 200
    ]
    texts_df = spark.createDataFrame(
        [*texts, ("sea", [])], "site string, terms array<string>"
    )
    shares_df = compute_topic_distributions(
        texts_df, ["site"], TopicSettings(n_topics=2)
    )
    dominant_topics = rows(
        shares_df.filter("share > 0.9"), "site", "n_texts", "top_terms"
    )
    assert [(site, n_texts) for site, n_texts, _ in dominant_topics] == [
        ("sea", 200),
        ("sky", 200),
    ]
    assert all(
        term.startswith(site)
        for site, _, top_terms in dominant_topics
        for term in top_terms
    )


def test_topic_model_retains_all_texts_with_large_vocabulary_and_shared_term(spark):
    rare_terms_sql = "transform(sequence(1, 20), n -> concat(id, '-', n))"
    texts_df = spark.range(3000).selectExpr(
        "id % 100 AS site",
        f"IF(id < 100, array(), {rare_terms_sql}) || array('the') AS terms",
    )
    shares_df = compute_topic_distributions(
        texts_df, ["site"], TopicSettings(n_topics=2, iterations=3)
    )
    assert rows(shares_df, "site", "topic", "n_texts") == [
        (site, topic, 30) for site in range(100) for topic in range(2)
    ]


def test_topic_shares_sum_to_one_per_site_and_month(spark, sample_archive):
    totals_df = (
        learning.learn_fragment_topics(spark, sample_archive)
        .groupBy("site", "month")
        .sum("share")
    )
    assert {f"{total:.6f}" for _, _, total in rows(totals_df)} == {"1.000000"}


@pytest.mark.parametrize("archive", ["odd_archive", "empty_archive"])
@pytest.mark.parametrize(
    ("job", "result"),
    [
        (learning.learn_page_genres, "predicted"),
        (learning.learn_fragment_types, "predicted"),
        (learning.estimate_fragment_dates, "estimated_date"),
        (learning.predict_page_change, "probability"),
        (learning.learn_fragment_topics, "share"),
    ],
)
def test_edge_case_and_empty_archives_yield_no_null_results(
    spark, request, archive, job, result
):
    assert (None,) not in rows(job(spark, request.getfixturevalue(archive)), result)
