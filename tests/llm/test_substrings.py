"""Tests for substring deduplication."""

import math
import random

import pytest

from tenderlake.llm.substrings import remove_duplicate_substrings
from tenderlake.llm.suffix_trees import build_anchored_runs
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.rows import values


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [
        (row[0], math.inf if row[0] is None else row[0], words_of(row[1]))
        for row in rows
    ]
    min_rank = {}
    for _, rank, words in tokenized:
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            min_rank[ngram] = min(rank, min_rank.get(ngram, math.inf))
    expected = []
    for doc_id, rank, words in tokenized:
        removal_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if min_rank[" ".join(words[start : start + window])] < rank:
                removal_mask[start : start + window] = [True] * window
        remaining_words = [
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ]
        expected.append((doc_id, len(words), sum(removal_mask), remaining_words))
    return sort_rows(expected)


def assert_matches_brute_force(rows: list[tuple], window: int, **kwargs) -> None:
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(make_documents(rows)), window, **kwargs
    )
    actual = values(result_df, "doc_id", "n_words", "n_removed", "text")
    assert sort_rows((*row[:3], words_of(row[3])) for row in actual) == brute_force(
        rows, window
    )


def test_runs_cover_each_window_once_and_windows_contain_run_prefix():
    rng = random.Random(0)
    lengths = [0, 49, 50, 51, 400, 3, 120]
    runs = build_anchored_runs(
        [" ".join(random_words(rng, n)).encode() for n in lengths], 50, 16
    )
    windows = [
        (row, start + offset)
        for row, start, count in zip(runs["row"], runs["start"], runs["windows"])
        for offset in range(count)
    ]
    assert windows == [
        (row, pos) for row, n in enumerate(lengths) for pos in range(n - 49)
    ]
    assert (runs["windows"] - 1 <= runs["lead"]).all() and (
        runs["lead"] + 16 <= 50
    ).all()


@pytest.mark.parametrize("max_suffixes", [2000, 2])
def test_edited_copies_and_shared_substrings_match_brute_force(spark, max_suffixes):
    rng = random.Random(9)
    original, texts = random_words(rng, 260), []
    for i in range(60):
        start = rng.randrange(120)
        excerpt = original[start : start + rng.choice([49, 50, 51, 140, 260])]
        if i % 2:
            excerpt[rng.randrange(len(excerpt))] = "Edited"
        texts.append(
            [*random_words(rng, i % 5), *excerpt, *random_words(rng, i % 3 * 30)]
        )
    unshared_words = random_words(rng, 60)
    texts += [
        unshared_words + unshared_words,
        ["ha"] * 130,
        ["ha"] * 50,
        ["ha", "ho"] * 40,
        ["ho", "ha"] * 26,
    ]
    rng.shuffle(texts)
    rows = [
        (doc_id, rng.choice(" \n").join(words)) for doc_id, words in enumerate(texts)
    ]
    assert_matches_brute_force(rows, 50, max_suffixes=max_suffixes)


@pytest.mark.parametrize(("window", "max_suffixes"), [(1, 5), (9, 2000), (9, 3)])
def test_two_word_vocabulary_matches_brute_force(spark, window, max_suffixes):
    rng = random.Random(window)
    rows = [
        (n, " ".join(random_words(rng, rng.randrange(25), vocabulary=2)))
        for n in range(80)
    ]
    assert_matches_brute_force(rows, window, max_suffixes=max_suffixes)


def test_removed_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [(1, "a b c"), (2, "d e f"), (3, "one\n\ntwo a b c d e f three\ta b c")]
    *_, (_, removed, text) = values(
        remove_duplicate_substrings(make_documents(rows), 3),
        "doc_id",
        "removed",
        "text",
    )
    assert (removed, text) == ([(2, 8), (9, 12)], "one\n\ntwo three\t")


def test_edge_case_rows(spark):
    null_id_text, duplicate_text = (
        " ".join(random_words(random.Random(seed), 70)) for seed in (1, 2)
    )
    rows = [
        (None, null_id_text),
        (9, null_id_text),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, f"x {LONG_TEXT[-900:]}"),
    ]
    assert_matches_brute_force([*EDGE_CASE_ROWS, *rows], 50)


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_documents([])).isEmpty()
