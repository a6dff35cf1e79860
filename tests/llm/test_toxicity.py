"""Tests for the toxicity lexicon and its training. Insults, obfuscations and labels are synthetic."""

import random

import pytest

from tenderlake.llm.lexicon import Matcher, normalize_words
from tenderlake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_words,
)
from tests.rows import create_df, values

WEIGHTS = {
    "idiot": 5.0,
    "loser": 4.0,
    "trash": 3.0,
    "stup*": 2.0,
    "stupid": 6.0,
    "shut up": 1.0,
}
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT, idiot!", ["idiot", "idiot"]),
        ("1d10t 1o53r tr@$h", ["idiot", "loser", "trash"]),
        ("іdіоt ＩＤＩＯＴ lo\u200bser", ["idiot", "idiot", "loser"]),
        ("trash$$$ idio7", ["trash", "idiot"]),
        ("stupid stupidity", ["stupid", "stup*"]),
        ("shut\n  up", ["shut up"]),
        ("closer idiotic 1053", []),
        ("a trash bag, a tr4sh-bag and trash", ["trash"]),
        ("", []),
    ],
)
def test_matcher_finds_expected_terms(text, terms):
    hits = Matcher(WEIGHTS, ["trash bag"]).hits(normalize_words(text.encode()))
    assert hits == [(WEIGHTS[term], term) for term in terms]


def test_invalid_utf8_is_treated_as_word_separator():
    assert normalize_words(b"one\xfftwo") == ["one", "two"]


def test_score_is_length_normalized_and_long_text_is_not_truncated(spark):
    texts = ["idiot", f"{LONG_TEXT} idiot", LONG_TEXT, LONG_TEXT + " idiot" * 200]
    scored_df = score_toxicity(make_documents(enumerate(texts)), ToxicityModel(WEIGHTS))
    short, diluted, clean, abusive = (
        score for _, score in values(scored_df, "doc_id", "score")
    )
    assert 0 < clean < diluted < 0.7 < short < abusive <= 1


def test_model_learns_words_and_stems_and_classifies_held_out_texts(spark):
    rng = random.Random(2)
    syllables = "ba de ki lo mu na po ru se ti".split()

    def make_text(is_toxic: bool) -> str:
        words = [
            "".join(rng.choices(syllables, k=3)) for _ in range(rng.randint(20, 150))
        ]
        for i in rng.sample(range(len(words)), 3 * is_toxic):
            words[i] = rng.choice(["grolk", f"zarg{words[i]}"])
        return " ".join(words)

    rows = [(doc_id, make_text(doc_id % 5 == 0)) for doc_id in range(600)]
    # Many duplicates of one toxic text must not cause its benign words to be learned as toxic.
    rows += [(-5 * copy, rows[0][1]) for copy in range(1, 60)]
    labels_df = create_df(
        LABEL_SCHEMA,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows if doc_id < 400],
    )
    model = fit_toxicity(make_documents(rows), labels_df, examples_per_class=200)
    assert {"grolk", "zarg*"} <= model.weights.keys()
    assert all(term.startswith(("grolk", "zarg")) for term in model.weights)

    clean_df = drop_toxic(make_documents(rows[400:600]), model)
    assert values(clean_df, "doc_id") == [
        doc_id for doc_id in range(400, 600) if doc_id % 5
    ]


def test_incidental_matches_do_not_flag_long_clean_document(spark):
    rng = random.Random(3)

    def make_text(num_words: int, num_hits: int) -> str:
        return " ".join(
            rng.sample(
                random_words(rng, num_words, 50) + ["grolk"] * num_hits,
                num_words + num_hits,
            )
        )

    # The insult is 1 in 2,000 words of clean training text, and 1 in 1,000 of the long clean text.
    rows = [(n, make_text(100, 4 if n < 60 else int(n % 20 == 0))) for n in range(460)]
    model = fit_toxicity(
        make_documents(rows),
        create_df(LABEL_SCHEMA, [(n, int(n < 60)) for n, _ in rows]),
    )
    held_out = [
        make_text(400_000, 400),
        make_text(100, 0),
        make_text(100, 4),
        make_text(400_000, 12_000),
    ]
    assert values(drop_toxic(make_documents(enumerate(held_out)), model), "doc_id") == [
        0,
        1,
    ]


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(4, 1)],
        [(1, 1), (2, 0)],
        [(4, 1), (4, 0), (None, 1), (3, None), (-(2**63), 0)],
    ],
)
def test_edge_case_rows_are_not_flagged_with_insufficient_labels(spark, labels):
    docs_df = make_edge_case_documents()
    model = fit_toxicity(docs_df, create_df(LABEL_SCHEMA, labels))
    scores = values(score_toxicity(docs_df, model), "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and 0 < min(scores) == max(scores) < 0.5


def test_drop_toxic_preserves_schema_and_clean_edge_case_rows(spark):
    clean_df = drop_toxic(make_edge_case_documents(), ToxicityModel({"another": 9.0}))
    assert clean_df.dtypes == make_edge_case_documents().dtypes
    assert values(clean_df, "doc_id") == [None, None, -(2**63), 1, 2, 3, 4, 4]


def test_empty_input(spark):
    model = fit_toxicity(make_documents([]), create_df(LABEL_SCHEMA, [(1, 1), (2, 0)]))
    assert score_toxicity(make_documents([]), model).isEmpty()
