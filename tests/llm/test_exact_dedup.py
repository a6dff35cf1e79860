"""Tests for exact deduplication."""

import random
from collections import defaultdict

import pytest

from tenderlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    words_of,
)
from tests.rows import values


@pytest.mark.parametrize("bitmap_words", [1, 2**20])
def test_duplicate_groups_match_full_text_comparison(as_if_large, bitmap_words):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("aé \n\u00a0", k=rng.randrange(7))) for _ in range(400)
    ]
    texts += ["the same start, one end", "the same start, two end", *["a crowd"] * 200]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(words_of(text))].append((-len(text), doc_id))
    expected = [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    ]
    result_df = find_exact_duplicates(
        make_documents(enumerate(texts)), prefix_bytes=2, bitmap_words=bitmap_words
    )
    assert values(result_df) == sorted(expected)


def test_distinguishes_long_texts_by_last_character(spark):
    texts = [f"{LONG_TEXT}a", f"{LONG_TEXT}b", f"{LONG_TEXT} a"]
    result_df = find_exact_duplicates(make_documents(enumerate(texts)))
    assert values(result_df, "doc_id", "keep_id") == [(0, 2), (1, 1), (2, 2)]


def test_handles_edge_case_rows(spark):
    assert values(find_exact_duplicates(make_edge_case_documents())) == [
        (None, None, 1, True),
        (None, 3, 4, False),
        (-(2**63), -(2**63), 1, True),
        (1, 3, 4, False),
        (2, 3, 4, False),
        (3, 3, 4, True),
        (4, 4, 1, True),
        (4, 4, 2, False),
        (4, 4, 2, True),
    ]


def test_drop_duplicates_preserves_schema_and_keeps_one_row_per_group(spark):
    deduplicated_df = drop_exact_duplicates(make_edge_case_documents())
    assert deduplicated_df.dtypes == make_edge_case_documents().dtypes
    assert values(deduplicated_df, "doc_id") == [None, -(2**63), 3, 4, 4]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents([])).isEmpty()
