"""String similarity self-join by edit distance, avoiding an all-pairs comparison per group.

Two edits leave at least one of a string's three segments intact, so candidates come from a
join on segments (Li, Deng, Wang and Feng, "Pass-Join", 2011). That join key can be skewed:
thousands of names begin with the same title. Strings with a hot segment are instead joined on
their variants with up to two characters deleted (Bocek, Hunt and Stiller, "FastSS", 2007),
which only similar strings share. Neither filter produces false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize
from tenderlake.session import shuffle_partitions

MAX_EDITS = 2
_SEGMENTS = MAX_EDITS + 1


def find_similar_pairs(
    df: DataFrame, keys: Sequence[str], column: str, hot_threshold: int = 128
) -> DataFrame:
    """Return the pairs in each group whose ``column`` values are one or two edits apart.

    Strings in ``df`` must be unique per group. The result has the keys, the ``distance``, and
    the remaining columns of both rows as structs ``a`` and ``b``, where ``a`` sorts first.
    """
    other_cols = [name for name in df.columns if name not in (*keys, column)]
    item = F.struct(column, *other_cols).alias("item")
    strings = _index_and_repartition(
        df.select(*keys, F.col(column).alias("text"), item), keys
    )

    probes = _segment_probes(strings, keys)
    segments = probes.where("is_own")
    # Deletion variants grow quadratically with length, so long strings get a higher threshold.
    threshold = hot_threshold * F.greatest(
        F.lit(1), F.pow(F.max(F.length("text")) / 24, 2)
    )
    hot_segments = segments.groupBy("segment").agg(
        (F.count("*") > threshold).alias("crowded")
    )
    hot_segments = materialize(hot_segments.where("crowded").select("segment"))

    cold_df = skew_join(segments, hot_segments, ["segment"], "anti")
    cold_df = cold_df.select(*keys, "segment", F.col("item").alias("other"))
    candidates = skew_join(probes, cold_df, [*keys, "segment"]).select(
        *keys, "item", "other"
    )
    if not hot_segments.isEmpty():
        hot_df = skew_join(probes, hot_segments, ["segment"], "semi").select(
            *strings.columns
        )
        candidates = candidates.union(
            _pairs_by_symmetric_delete(hot_df.distinct(), keys)
        )

    distance = F.levenshtein(f"item.{column}", f"other.{column}", MAX_EDITS)
    a = F.least("item", "other").alias("a")
    b = F.greatest("item", "other").alias("b")
    return (
        candidates.where(distance > 0)
        .select(*keys, distance.alias("distance"), a, b)
        .distinct()
    )


def _index_and_repartition(strings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and assign ids, even for small inputs: each string explodes into many rows."""
    num_partitions = shuffle_partitions(strings.sparkSession)
    repartitioned = strings.repartition(num_partitions, F.xxhash64(*keys, "text"))
    return materialize(
        repartitioned.withColumn("string", F.monotonically_increasing_id())
    )


def _segment_probes(strings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash each substring that could match a segment of a string of equal or shorter length."""
    probe_specs = [
        F.struct(F.lit(length_diff), F.lit(index), F.lit(shift))
        for length_diff in range(MAX_EDITS + 1)
        for index in range(_SEGMENTS)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= MAX_EDITS - index
    ]
    length = F.length("text") - F.col("shorter")
    index = F.col("index")
    start = F.floor(index * length / _SEGMENTS)
    end = F.floor((index + 1) * length / _SEGMENTS)
    substring = F.substr("text", start + F.col("shift") + 1, end - start)
    probes = strings.select(
        "*", F.inline(F.array(*probe_specs)).alias("shorter", "index", "shift")
    )
    return probes.select(
        *strings.columns,
        F.xxhash64(*keys, length, index, substring).alias("segment"),
        ((F.col("shorter") == 0) & (F.col("shift") == 0)).alias("is_own"),
    )


def _pairs_by_symmetric_delete(strings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return pairs that match after up to two deletions each. Variants are shuffled as hashes."""

    def delete_char(text: Column, position: Column) -> Column:
        return F.overlay(text, F.lit(""), position, F.lit(1))

    strings = _index_and_repartition(strings, keys)
    # Deleting past the end is a no-op, which also yields the variants with zero or one deletion.
    past_end = F.length("text") + 1
    variants = (
        strings.withColumn("first", F.explode(F.sequence(F.lit(1), past_end)))
        .withColumn("text", delete_char(F.col("text"), F.col("first")))
        .withColumn("second", F.explode(F.sequence("first", past_end)))
        .select(
            "string",
            F.xxhash64(*keys, delete_char(F.col("text"), F.col("second"))).alias(
                "rest"
            ),
        )
        # Repeated characters produce duplicate variants. The join reuses this shuffle.
        .repartition("rest")
        .distinct()
    )
    matches = variants.alias("a").join(variants.alias("b").hint("merge"), "rest")
    pairs = matches.select("a.string", F.col("b.string").alias("partner"))
    pairs = pairs.where(F.col("string") < F.col("partner")).distinct()
    right_df = strings.select(
        F.col("string").alias("partner"), F.col("item").alias("other")
    )
    return (
        pairs.join(strings, "string")
        .join(right_df, "partner")
        .select(*keys, "item", "other")
    )
