"""Bitmap prefilters that drop most non-matching rows before a join's shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# About 268 million bits, giving a 4% false positive rate at ten million keys.
BITMAP_WORDS = 2**22

# Each id range covers 4,096 consecutive ids.
_ID_RANGE_BITS = 12


def flag_probable_matches(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[Column | str],
    flag_col: str,
    words: int = BITMAP_WORDS,
) -> DataFrame:
    """Flag every row whose key is in ``keys_df``, allowing false positives.

    Keys must have the same types in both DataFrames. They are hashed into a bitmap (a single-hash
    Bloom filter) of at most ``words`` rows of two longs, and only that bitmap is broadcast.
    """
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(64 * words))
    bitmap = keys_df.groupBy(_word_index(bit_index)).agg(
        F.bit_or(_bit_mask(bit_index)).alias("_bits")
    )
    return flag_in_bitmap(df, F.broadcast(bitmap), bit_index, flag_col)


def build_new_id_bitmap(
    batch: DataFrame, existing: DataFrame, id_col: Column
) -> DataFrame:
    """Build an exact bitmap of the non-null integer ids in ``batch`` but not in ``existing``.

    Each task packs its ids before the shuffle, so 64 sequential ids are shuffled as one row.
    """
    batch_bits = batch.select(_word_index(id_col), _bit_mask(id_col).alias("offered"))
    existing_bits = existing.select(
        _word_index(id_col), _bit_mask(id_col).alias("known")
    )
    new_bits = F.bit_or("offered").bitwiseAND(
        F.bitwise_not(F.zeroifnull(F.bit_or("known")))
    )
    combined = batch_bits.unionByName(existing_bits, allowMissingColumns=True)
    return (
        combined.groupBy("_word")
        .agg(new_bits.alias("_bits"))
        .where(F.col("_bits") != 0)
    )


def flag_in_bitmap(
    df: DataFrame, bitmap: DataFrame, bit_index: Column, flag_col: str
) -> DataFrame:
    """Add a flag indicating whether the row's ``bit_index`` is set in the bitmap."""
    joined = df.select("*", _word_index(bit_index)).join(bitmap, "_word", "left")
    is_set = F.zeroifnull(F.col("_bits").bitwiseAND(_bit_mask(bit_index))) != 0
    return joined.withColumn(flag_col, is_set).drop("_word", "_bits")


def flag_probably_new(
    df: DataFrame,
    new_keys: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    words: int = BITMAP_WORDS,
) -> DataFrame:
    """Like ``flag_probable_matches``, but still selective with billions of new sequential ids.

    That many keys saturate the bitmap. However, ids are assigned sequentially, so new ones fall
    in few ranges. For a single bigint key, rows are also checked against a bitmap of those ranges.
    """
    flagged = flag_probable_matches(df, new_keys, keys, flag_col, words)
    if new_keys.select(*keys).dtypes != [(keys[0], "bigint")]:
        return flagged
    range_flagged = flag_probable_matches(
        flagged, new_keys, [F.shiftright(keys[0], _ID_RANGE_BITS)], "_near", words
    )
    return range_flagged.withColumn(flag_col, F.col(flag_col) & F.col("_near")).drop(
        "_near"
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it, allowing false positives."""
    return (
        flag_probable_matches(df, keys_df, keys, "_likely")
        .where("_likely")
        .drop("_likely")
    )


def _word_index(bit_index: Column) -> Column:
    return F.shiftright(bit_index.cast("long"), 6).alias("_word")


def _bit_mask(bit_index: Column) -> Column:
    bit_offset = bit_index.cast("long").bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
