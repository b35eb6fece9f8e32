import zlib

import pytest

from pagefold.llm.quality import score_quality, train_quality_model
from pagefold.llm.queries import document_quality
from tests.llm.support import make_df, generate_text, read_table_rows

LABELS_SCHEMA = "doc_id long, quality int"


def good_line(seed):
    return generate_text(seed, 30).capitalize() + "."


def bad_line(seed):
    # Simulate low-quality text with all caps and excessive punctuation.
    return generate_text(seed, 30).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, "\n".join(map(good_line if n % 3 else bad_line, range(n, n + 1 + n % 5))))
        for n in range(200)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(200)] + [
        (1, 1),
        (1, 0),
        (2, None),
        (None, 0),
        (500, 1),
        (900, 0),
    ]
    documents = make_df(spark, texts + texts[:9] + [(500, None), (None, "x")])
    return train_quality_model(documents, make_df(spark, labels, LABELS_SCHEMA))


def score(spark, model, *texts):
    return [
        row[0]
        for row in make_df(spark, enumerate(texts))
        .select(score_quality("text", model))
        .collect()
    ]


def test_predicts_quality_of_held_out_documents(spark, sample_archive):
    predictions = {
        row.doc_id: row for row in document_quality(spark, sample_archive).collect()
    }
    assert len(predictions) == len(read_table_rows(sample_archive, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions.values()
    )
    held_out = [
        label
        for label in read_table_rows(sample_archive, "labels")
        if predictions[label["doc_id"]].held_out
    ]
    is_correct = [
        predictions[label["doc_id"]].predicted == label["quality"] for label in held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.93


def test_score_is_weighted_by_line_length(spark, model):
    good_text = "\n".join(map(good_line, range(300, 306))) + "\n"
    bad_text = "\n".join(map(bad_line, range(3)))
    (prediction,) = score(spark, model, f"{good_text} \n{bad_text}")
    assert [(line.number, line.good > 0.5) for line in prediction.lines] == [
        (n, n < 6) for n in range(10) if n != 6
    ]
    assert prediction.score == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.05
    )


def test_long_text_is_not_truncated(spark, model):
    text = "\n".join([*map(good_line, range(1000)), *map(bad_line, range(6000))])
    assert 0.05 < score(spark, model, text)[0].score < 0.2


def test_null_and_blank_texts_score_zero(spark, model):
    assert score(spark, model, None, "", " \n\t\n") == [(0.0, [])] * 3


def test_score_is_independent_of_other_rows_in_batch(spark, model):
    texts = [
        "a",
        "a",
        "a b",
        "a b",
        good_line(1),
        good_line(1),
        "\n",
        "a a",
        bad_line(1) + "\nA",
    ] * 3
    batch_scores = [row.score for row in score(spark, model, *texts)]
    individual_scores = {
        text: score(spark, model, text)[0].score for text in set(texts)
    }
    assert batch_scores == pytest.approx(
        [individual_scores[text] for text in texts], abs=1e-6
    )


def test_model_trained_on_empty_input_returns_neutral_score(spark):
    model = train_quality_model(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert score(spark, model, "Any text.")[0].score == 0.5
    assert score(spark, model) == []
