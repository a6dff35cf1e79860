"""Find exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Uses only built-in Spark functions, and finds the duplicate groups without shuffling any text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.corpus import WHITE_SPACE, row_key, take_rows, text_or_empty
from tenderlake.operators.keyed import find_duplicate_values
from tenderlake.operators.sieve import BITMAP_WORDS, flag_probable_matches
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize

PREFIX_BYTES = 128


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing all ASCII whitespace."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def find_exact_duplicates(
    docs: DataFrame,
    *passthrough_cols: Column,
    prefix_bytes: int = PREFIX_BYTES,
    bitmap_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Group texts that are identical ignoring ASCII whitespace, and choose one row per group.

    Returns, for every row, ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size``,
    ``kept`` and the ``passthrough_cols`` expressions. The row with the most code points is
    retained, with ties broken by the smallest id.

    The first scan computes each text's length and a hash of its first ``prefix_bytes``. Rows of
    equal length are grouped by that hash, and only rows that match on both have their full
    content hashed in the second scan. The candidate groups are passed to that scan as a bitmap of
    at most ``bitmap_words`` longs. A saturated bitmap causes extra hashing but never affects
    correctness.

    Null text is treated as empty and matches every blank text. Null ids sort last. Among rows
    with the same id and text, exactly one is kept. Empty input returns an empty result.
    """
    content = remove_whitespace(text_or_empty()).cast("binary").alias("content")
    length = F.octet_length("content").alias("length")
    prefix_hash = F.xxhash64(F.substring("content", 1, prefix_bytes)).alias("prefix")

    fingerprints = materialize(docs.select(content).select(length, prefix_hash))
    duplicate_lengths = materialize(find_duplicate_values(fingerprints, "length"))
    length_matches = skew_join(
        fingerprints,
        duplicate_lengths.select("length"),
        ["length"],
        "semi",
        counts=duplicate_lengths,
    )
    duplicate_prefixes = materialize(
        find_duplicate_values(length_matches, "prefix", within=["length"])
    )

    sort_key = F.struct(
        (-F.char_length(text_or_empty())).alias("shortness"),
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.monotonically_increasing_id().alias("place"),
    )
    texts = docs.select(
        content,
        sort_key.alias("merit"),
        F.struct("doc_id", *passthrough_cols).alias("given"),
    )
    texts = texts.select("*", length, prefix_hash)
    texts = flag_probable_matches(
        texts, duplicate_prefixes, ["length", "prefix"], "survives", bitmap_words
    )
    digest = F.when(F.col("survives"), F.unhex(F.sha2("content", 256))).alias("digest")
    digests_df = materialize(texts.select("given", "merit", digest))

    candidates = digests_df.where(F.col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(
        F.min("merit").alias("best"), F.count("*").alias("size")
    )
    grouped_df = skew_join(
        candidates, materialize(groups.where("size > 1")), ["digest"], "left"
    )
    best_sort_key = F.coalesce("best", "merit")
    return grouped_df.unionByName(
        digests_df.where("digest IS NULL"), allowMissingColumns=True
    ).select(
        "given.doc_id",
        best_sort_key["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (best_sort_key["place"] == F.col("merit.place")).alias("kept"),
        *[
            F.col("given")[name].alias(name)
            for name in docs.select(*passthrough_cols).columns
        ],
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    groups = find_exact_duplicates(docs, row_key().alias("key"))
    return take_rows(docs, groups, row_key(), copies=F.count_if("kept"))
