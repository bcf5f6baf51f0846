from __future__ import annotations

import pytest

from skerry.llm.language import MAX_LANGUAGES, fit_language_model, identify_languages
from tests.helpers import rows_by_key, rows
from tests.llm.samples import EDGE_CASE_TEXTS, SYLLABLES, generate_text

LABELLED_SCHEMA = "lang string, text string"


def generate_examples(seeds, words=40):
    return [
        (language, generate_text(words, seed, language))
        for language in SYLLABLES
        for seed in seeds
    ]


def test_predicts_family_and_language_of_unseen_texts(table):
    noise = [
        (None, generate_text(40, 1)),
        ("en", None),
        ("xx", "123"),
        ("de", generate_text(40, 2, "fr")),
    ] + [("en", "the the")] * 300
    model = fit_language_model(
        table(generate_examples(range(60)) + noise, LABELLED_SCHEMA),
        rows_per_language=30,
    )
    assert [classifier.labels for classifier in model.languages] == [
        ["de", "en"],
        ["es", "fr"],
    ]
    mostly_german = f"{generate_text(20_000, 1)} {generate_text(200_000, 1, 'de')}"
    unseen_df = table(
        [*generate_examples(range(100, 130), words=8), ("de", mostly_german)],
        LABELLED_SCHEMA,
    )
    for language, predicted, family, score in rows(
        identify_languages(unseen_df, model).drop("text")
    ):
        assert (predicted, family) == (
            language,
            "Germanic" if language in ("de", "en") else "Romance",
        )
        assert 0.5 < score <= 1


def test_label_without_known_family_is_its_own_family(table):
    relabelled_df = table(
        [
            (f"label {language}", text)
            for language, text in generate_examples(range(10))
        ],
        LABELLED_SCHEMA,
    )
    result_df = identify_languages(relabelled_df, fit_language_model(relabelled_df))
    assert rows(
        result_df.selectExpr("count_if(lang = lang_pred AND lang = lang_family)")
    ) == [(40,)]


def test_only_texts_without_letters_are_undetermined(table, corpus):
    model = fit_language_model(table([("en", "only one example")], LABELLED_SCHEMA))
    assert rows_by_key(
        identify_languages(corpus(EDGE_CASE_TEXTS), model).select(
            "text", "lang_pred", "lang_score"
        )
    ) == {
        text: ("en", 1.0) if any(map(str.isalpha, text or "")) else ("und", 0.0)
        for text in EDGE_CASE_TEXTS
    }


def test_model_fit_on_empty_input_predicts_undetermined(table, corpus, check_columns):
    model = fit_language_model(table([], LABELLED_SCHEMA))
    assert set(
        rows(identify_languages(corpus(EDGE_CASE_TEXTS), model).select("lang_pred"))
    ) == {("und",)}
    check_columns(
        lambda df: identify_languages(df, model), corpus(EDGE_CASE_TEXTS), "lang_pred"
    )


def test_rejects_too_many_labels(table):
    with pytest.raises(ValueError, match="different labels"):
        fit_language_model(
            table(
                [(str(label), "text") for label in range(MAX_LANGUAGES + 1)],
                LABELLED_SCHEMA,
            )
        )
