"""Tests for language identification, using synthetic languages."""

import math
import random
from collections import Counter

import pytest

from tenderlake.llm.language import Ngrams, fit_language_model, identify_languages
from tests.llm.corpora import make_documents, make_edge_case_documents
from tests.rows import values

SYLLABLES = {
    "aa": "ka ri to na mi su".split(),
    "bb": "ak ir ot an im us".split(),
    "cc": "да не жи ло ру".split(),
}


def sentence(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    languages = [*SYLLABLES] * 40
    return fit_language_model(
        make_documents((0, sentence(rng, lang, 20), lang) for lang in languages)
    )


def test_identifies_unseen_texts_regardless_of_case_and_language_label(model):
    rng = random.Random(6)
    languages = [*SYLLABLES] * 100
    texts = [f"{sentence(rng, lang, 3).upper()}, 42!" for lang in languages]
    predictions_df = identify_languages(
        make_documents((n, text, "aa") for n, text in enumerate(texts)), model
    )
    assert values(predictions_df, "doc_id", "lang_pred") == list(enumerate(languages))


def test_long_text_is_scored_without_truncation(model):
    rng = random.Random(7)
    text = f"{sentence(rng, 'aa', 20_000)} {sentence(rng, 'bb', 30_000)}"
    assert values(identify_languages(make_documents([(1, text)]), model)) == [
        (1, "bb", 1.0)
    ]


def test_scores_match_naive_bayes_posteriors(spark):
    def extract_ngrams(text: str) -> list[str]:
        return [
            f" {text} "[start : start + size]
            for start in range(len(text) + 1)
            for size in (1, 2)
        ]

    def compute_likelihood(texts: list[str]) -> float:
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        return math.prod(
            (counts[ngram] + 1) / (counts.total() + 2**16)
            for ngram in extract_ngrams("ab a")
        )

    train_df = make_documents([(1, "ab ab", "x"), (2, "b", "x"), (3, "ba a", "y")])
    fitted_model = fit_language_model(train_df, Ngrams(longest=2), smoothing=1)
    score_x = 2 * compute_likelihood(["ab ab", "b"])
    score_y = compute_likelihood(["ba a"])
    actual = values(identify_languages(make_documents([(9, "Ab, a.")]), fitted_model))
    assert actual == [(9, "x", pytest.approx(score_x / (score_x + score_y)))]


def test_breaks_ties_alphabetically_and_ignores_non_letters(spark):
    fitted_model = fit_language_model(
        make_documents([(1, "same", "y"), (2, "same", "x"), (3, "123", "z")])
    )
    predictions_df = identify_languages(
        make_documents([(1, "same"), (2, "12 … ½ 😀")]), fitted_model
    )
    assert values(predictions_df) == [(1, "x", 0.5), (2, "und", 0.0)]


def test_handles_edge_case_rows(spark):
    actual = values(
        identify_languages(
            make_edge_case_documents(), fit_language_model(make_edge_case_documents())
        )
    )
    assert [row[0] for row in actual if row[1:] == ("und", 0.0)] == [None, 1, 2, 3]
    assert sum(row[1] in ("en", "fr") and 0.5 <= row[2] <= 1 for row in actual) == 5


def test_handles_empty_input(model):
    assert identify_languages(make_documents([]), model).isEmpty()
    untrained_model = fit_language_model(make_documents([]))
    assert values(
        identify_languages(make_documents([(1, "text")]), untrained_model)
    ) == [(1, "und", 0.0)]
