import zlib

import pytest

from pagefold.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from pagefold.llm.queries import identify_document_languages
from tests.llm.support import (
    SYLLABLES,
    to_multiset,
    make_df,
    generate_text,
    read_table_rows,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 150, lang), lang)
        for seed in range(20)
        for lang in SYLLABLES
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "no label", None),
        (2, "123", "zz"),
        *rows[:5],
    ]
    return train_language_model(make_df(spark, rows + edge_case_rows, LABELLED_SCHEMA))


def predict_languages(spark, model, *texts):
    return [
        row[0]
        for row in make_df(spark, enumerate(texts))
        .select(identify_language("text", model))
        .collect()
    ]


def test_predicts_language_of_held_out_documents(spark, sample_archive):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(sample_archive, "documents")
    }
    predictions = identify_document_languages(spark, sample_archive).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
    assert all(0 <= row.score <= 1 for row in predictions)


def test_spans_split_at_language_boundaries(spark, model):
    parts = [
        generate_text(100, 40, "aa"),
        generate_text(101, 12, "cc"),
        generate_text(102, 10, "bb"),
    ]
    text = " ".join(parts)
    (prediction,) = predict_languages(spark, model, text)
    assert [
        (text[start:end].strip(), lang) for start, end, lang in prediction.spans
    ] == list(zip(parts, ["aa", "cc", "bb"]))
    assert prediction.lang == "aa"
    assert prediction.score == pytest.approx(
        len(parts[0].replace(" ", "")) / len(text.replace(" ", "")), abs=0.01
    )


def test_detects_language_boundary_in_text_without_spaces(spark, model):
    first, second = (
        generate_text(1, n_words, lang).replace(" ", "")
        for n_words, lang in ((200, "cc"), (100, "bb"))
    )
    (prediction,) = predict_languages(spark, model, "t" + first + second)
    assert [span.lang for span in prediction.spans] == ["cc", "bb"]
    assert prediction.spans[1].start == pytest.approx(len(first), abs=48)


def test_infers_language_of_unknown_word_from_context(spark, model):
    predictions = predict_languages(
        spark,
        model,
        *(
            f"{generate_text(1, 5, lang)} xx {generate_text(2, 5, lang)}"
            for lang in SYLLABLES
        ),
    )
    assert [[span.lang for span in row.spans] for row in predictions] == [
        [lang] for lang in SYLLABLES
    ]


def test_long_text_is_not_truncated(spark, model):
    assert (
        predict_languages(
            spark,
            model,
            f"{generate_text(1, 20_000, 'aa')} {generate_text(2, 40_000, 'bb')}",
        )[0].lang
        == "bb"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == list(SYLLABLES)
    assert (
        predict_languages(spark, model, None, "", " \n", "12 + 3 = 😀 ²")
        == [("und", 0.0, [])] * 4
    )


def test_filter_drops_low_scoring_documents_and_keeps_others_unchanged(spark, model):
    multilingual_text = " ".join(
        generate_text(7, 300, lang)[:1000] for lang in SYLLABLES
    )
    documents = make_df(
        spark,
        [
            *[(1, generate_text(1, 30))] * 2,
            (None, "ÜPFUNG"),
            (2, None),
            (3, "42"),
            (4, multilingual_text),
        ],
    )
    assert to_multiset(filter_by_language_score(documents, model)) == to_multiset(
        documents.filter("doc_id = 1 OR doc_id IS NULL")
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    model = train_language_model(empty_df)
    assert predict_languages(spark, model, "words") == [("und", 0.0, [])]
    assert filter_by_language_score(empty_df, model).count() == 0


def test_raises_if_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(
            make_df(spark, [(n, "text", f"l{n}") for n in range(4)], LABELLED_SCHEMA),
            max_languages=3,
        )
