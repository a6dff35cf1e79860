"""Tests for selecting and replicating corpus rows by key."""

import pytest
from pyspark.sql import functions as F

from tenderlake.llm.corpus import row_key, take_rows
from tests.llm.corpora import make_documents, sort_rows
from tests.rows import values


@pytest.mark.parametrize(
    "bitmap_words", [1, 8, 2**20], ids=["full", "crowded", "sparse"]
)
def test_take_rows_returns_requested_copies_for_any_bitmap_size(
    as_if_large, bitmap_words
):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(600)]
    docs_df = make_documents([*rows, *rows[:40], *rows[:20], (None, None)])
    copy_counts_df = docs_df.select(
        row_key().alias("key"), F.expr("coalesce(doc_id % 4, 1) AS n")
    )
    result_df = take_rows(docs_df, copy_counts_df, row_key(), F.max("n"), bitmap_words)
    expected = [row for row in rows for _ in range(row[0] % 4)]
    assert values(result_df, "doc_id", "text") == sort_rows([*expected, (None, None)])
