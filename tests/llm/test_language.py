import random

import pytest

from spokelake.llm import language
from spokelake.llm.language import identify_languages, train_language_model
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, collect_by_id, prose, table


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(0, prose(rng, 200, lang), lang) for lang in SYLLABLES for _ in range(5)]
    rows += [(1, "qq", None), (2, None, "x"), (3, "4", "y")]
    return train_language_model(table(spark, rows))


def test_training_ignores_rows_without_label_or_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_estimates_language_proportions_and_ignores_isolated_foreign_words(
    spark, model
):
    rng = random.Random(2)
    mixtures = [{"bb": 300}, {"aa": 90, "cc": 210}, {"aa": 150, "bb": 90, "cc": 60}]
    mixtures += [{"aa": 300, "cc": 2}]
    texts = [
        " ".join(prose(rng, n, lang) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    predictions_df = identify_languages(table(spark, enumerate(texts)), model)
    actual = collect_by_id(predictions_df, "lang_pred", "languages")

    expected = [
        {"bb": 1},
        {"cc": 0.7, "aa": 0.3},
        {"aa": 0.5, "bb": 0.3, "cc": 0.2},
        {"aa": 1},
    ]
    for doc_id, proportions in enumerate(expected):
        lang_pred, languages = actual[doc_id]
        assert [lang_pred, *dict(languages)] == [next(iter(proportions)), *proportions]
        assert dict(languages) == pytest.approx(proportions, abs=0.01)


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(3)
    text = prose(rng, 200_000, "aa") + " " + prose(rng, 400_000, "bb")
    [row] = identify_languages(table(spark, [(1, text)]), model).drop("text").collect()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(2 / 3, abs=0.01))


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(table(spark, enumerate(EDGE_CASE_TEXTS)), model)
    actual = collect_by_id(predictions_df, "lang_pred", "score")
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        lang_pred, score = actual[doc_id]
        if any(char.isalpha() for char in text or ""):
            assert lang_pred in model.languages and 0 < score <= 1
        else:
            assert (lang_pred, score) == ("und", 0)


def test_tied_languages_resolve_alphabetically_and_split_score(spark):
    tied_model = train_language_model(
        table(spark, [(1, "kaki", "zz"), (2, "kaki", "aa")])
    )
    [row] = identify_languages(table(spark, [(1, "kaki")]), tied_model).collect()
    assert (row.lang_pred, row.score) == ("aa", 0.5)


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(table(spark, [(1, "kaki", lang) for lang in "abc"]))
