"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.session import shuffle_partitions

HOT_KEY_SETTING = "spark.tenderlake.hotKeyRows"
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Count rows per key and return a predicate matching the keys too frequent for one task.

    Only the ``MAX_HOT_KEYS`` most frequent keys qualify. Any key beyond that cap has under 0.1%
    of the rows and gets no special handling.
    """
    hot_hashes = _collect_hot_key_hashes(df, keys)
    return F.xxhash64(*keys).isin(hot_hashes) if hot_hashes else F.lit(False)


def max_salt_buckets(spark: SparkSession) -> int:
    """Return the salt bucket limit: several per shuffle partition, to offset uneven hashing."""
    return 4 * shuffle_partitions(spark)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null matches null as in ``groupBy``."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``left`` to ``right``, which has few rows per key. Null-safe.

    Spark chooses the join strategy. Unless it will broadcast ``right``, hot keys are salted
    across all partitions. Detecting them takes a pass over ``left``; to skip it, pass ``counts``,
    a materialized DataFrame with each key's ``count``. If no key can be hot, use
    ``null_safe_join`` instead. ``how`` is inner, left, semi or anti.
    """
    if will_be_broadcast(right) or not (
        hot_hashes := _collect_hot_key_hashes(left, keys, counts)
    ):
        return null_safe_join(left, right, keys, how)

    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    num_salts = max_salt_buckets(left.sparkSession)
    # The partition id spreads identical rows and, unlike a random salt, is stable across retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *left.columns), F.lit(num_salts))
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    salted = left.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated = right.withColumn("_salt", F.explode(all_salts))
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _collect_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> list[int]:
    threshold = int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    key_hash = F.xxhash64(*keys).alias("digest")
    counts = (
        df.groupBy(key_hash).count()
        if counts is None
        else counts.select(key_hash, "count")
    )
    hot_keys = (
        counts.where(F.col("count") > threshold)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return [row.digest for row in hot_keys]
