"""Key-based operators for incremental loads, deduplication and duplicate detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.sieve import flag_probably_new, prefilter_by_keys
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize


def find_new_keys(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys in ``batch`` but not in ``existing``, each with its row ``count``.

    Only keys are shuffled, and for a small batch a large table is prefiltered to roughly the
    batch's keys. Keys containing a null are excluded, or every rerun would insert them again.
    """
    batch_keys = materialize(batch.dropna(subset=list(keys)).groupBy(*keys).count())
    existing_keys = prefilter_by_keys(
        existing.select(*keys), batch_keys, keys
    ).distinct()
    return materialize(batch_keys.join(existing_keys, list(keys), "anti"))


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``batch`` rows with new keys, duplicates included, prefiltering before the shuffle."""
    new_keys = find_new_keys(batch, existing, keys)
    candidates = (
        flag_probably_new(batch, new_keys, keys, "_likely")
        .where("_likely")
        .drop("_likely")
    )
    return skew_join(candidates, new_keys.select(*keys), keys, "semi", counts=new_keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols`` with nulls lowest.

    Uses an aggregate instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    latest = F.max_by(F.struct(*df.columns), F.struct(*version_cols))
    return df.groupBy(*keys).agg(latest.alias("latest")).select("latest.*")


def find_duplicate_values(
    df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null values of ``column`` duplicated within a group, with their ``count``."""
    counts = df.where(F.col(column).isNotNull()).groupBy(*within, column).count()
    return counts.where(F.col("count") > 1)


def flag_duplicates(df: DataFrame, column: str, flag_col: str) -> DataFrame:
    """Add a flag that is true for every row whose non-null value also occurs in another row."""
    duplicates = materialize(find_duplicate_values(df, column))
    flags = duplicates.select(column, F.lit(True).alias(flag_col))
    return skew_join(df, flags, [column], "left", counts=duplicates).fillna(
        {flag_col: False}
    )
