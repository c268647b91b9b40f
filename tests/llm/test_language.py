"""Tests for language identification on synthetic languages, evaluated on held-out texts."""

import pytest

from citeflow.llm import language
from citeflow.sources.tables import create_inline_table
from tests.llm.texts import SYLLABLES, collect_by_id, generate_text


def fit(spark, examples):
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    return language.fit_languages(
        create_inline_table(spark, rows, "doc_id long, text string, lang string")
    )


def predict_languages(documents, model, texts):
    rows = collect_by_id(language.identify_languages(documents(texts), model))
    return [
        (rows[doc_id]["lang_pred"], rows[doc_id]["score"])
        for doc_id in range(len(texts))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        [
            (generate_text(seed, language=lang), lang)
            for lang in SYLLABLES
            for seed in range(5)
        ],
    )


def test_identifies_language_of_short_held_out_texts(documents, model):
    cases = [
        (generate_text(seed, 4, lang).upper(), lang)
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    predictions = predict_languages(documents, model, [text for text, _ in cases])
    assert [lang for lang, _ in predictions] == [lang for _, lang in cases]
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_prediction_uses_full_text(documents, model):
    [(lang, _)] = predict_languages(
        documents,
        model,
        [f"{generate_text(1, 40_000)} {generate_text(1, 80_000, 'south')}"],
    )
    assert lang == "south"


def test_texts_without_known_features_score_zero(documents, model):
    expected = [("und", 0), ("und", 0), ("und", 0), ("east", 0)]
    assert (
        predict_languages(documents, model, [None, "12 + 3", "\u0301", "言語"])
        == expected
    )


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(
    spark, documents
):
    small_model = fit(
        spark,
        [
            ("abcd z z z z z z z z mnopqrstuv", "one"),
            ("abcde xabcd abcdy", "two"),
            ("abcd", None),
        ],
    )
    predictions = predict_languages(
        documents, small_model, ["abcd", "abcdk", "kzk", "kyk"]
    )
    assert [lang for lang, _ in predictions] == ["one", "two", "one", "two"]


def test_ties_break_alphabetically_and_unlabelled_training_data_predicts_undetermined(
    spark, documents
):
    assert predict_languages(
        documents, fit(spark, [("same", "b"), ("same", "a")]), ["same"]
    ) == [("a", 0.5)]
    assert predict_languages(documents, fit(spark, [("same", None)]), ["same"]) == [
        ("und", 0)
    ]
