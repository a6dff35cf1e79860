"""Shared helpers for the corpus operators: tokenization, row keys and row selection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.sieve import flag_probable_matches
from tenderlake.operators.snapshot import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
CHOICE_BITMAP_WORDS = 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, so that malformed encodings cannot fail a task."""
    return text_or_empty().cast("binary")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def row_key(*extra_columns: str) -> Column:
    """Build a row key that tolerates duplicate or null ids. Keys sort by ``doc_id``, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text", *extra_columns).alias("content"),
    )


def take_rows(
    docs: DataFrame,
    selection_df: DataFrame,
    key: Column,
    copies: Column,
    bitmap_words: int = CHOICE_BITMAP_WORDS,
) -> DataFrame:
    """Drop or replicate rows of ``docs`` so each key's row count equals the aggregate ``copies``.

    ``selection_df`` must have one row, with its ``key``, for every row of ``docs``. Rows that
    share a key are treated as interchangeable.

    Two bitmap filters resolve most rows without a shuffle. The first holds the keys whose row
    count changes, and rows that do not match it pass through. The second holds the flagged keys
    that need at least one copy, and flagged rows that do not match it are dropped. Only rows that
    match both are shuffled to look up their copy count, so saturated bitmaps cost one shuffle of
    the texts but never affect correctness.
    """

    def flag_matches(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return flag_probable_matches(df, keys_df, ["key"], "flagged", bitmap_words)

    input_count = F.count("*").alias("had")
    key_counts = materialize(
        selection_df.groupBy("key").agg(copies.alias("copies"), input_count)
    )
    changed_keys = key_counts.where("copies <> had")
    retained_keys = (
        flag_matches(key_counts.where("copies > 0"), changed_keys)
        .where("flagged")
        .select("key", "copies")
    )
    keyed_df = flag_matches(
        docs.select(key.alias("key"), F.struct("*").alias("row")), changed_keys
    )
    candidates = flag_matches(
        keyed_df.where("flagged").drop("flagged"), retained_keys
    ).where("flagged")
    selected_df = (
        candidates.unionByName(retained_keys, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.sum("copies").alias("copies"),
        )
        .where(F.col("row").isNotNull() & (F.col("copies") > 0))
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return (
        keyed_df.where("NOT flagged")
        .select("row")
        .union(selected_df.select("row"))
        .select("row.*")
    )


def bounded_sample(
    df: DataFrame, key: Column, total_rows: int, max_rows: int
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows. ``key`` must be unique.

    The ``total_rows`` input rows are prefiltered by hash, so only about twice ``max_rows`` reach
    the final sort.
    """
    sample_hash = F.xxhash64(key, F.lit("sample"))
    return (
        df.where(F.pmod(sample_hash, F.lit(max(total_rows, 1))) < 2 * max_rows)
        .orderBy(sample_hash)
        .limit(max_rows)
    )
