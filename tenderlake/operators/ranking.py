"""Top-N rows and exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.operators.ordered import OrderedGroups
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize

# Adjacent buckets of the median histogram differ in value by about 0.1%.
_BUCKETS_PER_LOG_UNIT = 1_000


def top_n(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last.

    The leading sort column is scanned alone to find a cutoff value. Full rows are then read with
    that cutoff as a predicate, which can be pushed down to a database index or Parquet statistics.
    """
    leading_col = F.col(order[0])
    lowest = df.select(leading_col).orderBy(leading_col.asc_nulls_last()).limit(n)
    non_null_count, cutoff = lowest.agg(
        F.count(leading_col), F.max(leading_col)
    ).first()
    candidates = df.where(leading_col <= F.lit(cutoff)) if non_null_count == n else df
    return candidates.orderBy(*map(F.asc_nulls_last, order)).limit(n)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position``.

    Spark applies this limit in each task before the shuffle, so no single partition receives
    all the rows of a large group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn("position", position).where(F.col("position") <= n)
    return top_rows.withColumn("position", F.col("position").cast("long"))


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return the rows whose ``rank`` by descending value is at most ``n``; ties share a rank.

    Ranks are computed on distinct values, so a large set of ties is not shuffled to one task.
    """
    value_counts = df.groupBy(*keys, value_col).count()
    top_values = top_n_per_group(value_counts, keys, [F.desc(value_col)], n)
    running_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(F.desc(value_col))
    )
    ranks = top_values.select(
        *keys, value_col, (running_count - F.col("count") + 1).alias("rank")
    )
    return skew_join(
        df, materialize(ranks.where(F.col("rank") <= n)), [*keys, value_col]
    )


def median_bounds(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return each group's ``lower_middle`` and ``upper_middle`` values, equal for odd counts.

    Spark's exact percentile holds a whole group in one task's memory. Instead, a log-scale
    histogram, whose size is bounded by the range of a double, locates the buckets containing
    the middle ranks. Only the values in those buckets are shuffled and sorted.
    """
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    values = df.where(value.isNotNull()).select(
        *keys, bucket.alias("bucket"), value.alias("value")
    )
    lower_rank = F.shiftright(F.col("size") + 1, 1)
    upper_rank = F.shiftright(F.col("size"), 1) + 1

    def contains_rank(rank: Column, offset: Column) -> Column:
        return (offset < rank) & (rank <= offset + F.col("count"))

    window = Window.partitionBy(*keys)
    histogram = values.groupBy(*keys, "bucket").count()
    histogram = histogram.select(
        "*",
        F.sum("count").over(window).alias("size"),
        (F.sum("count").over(window.orderBy("bucket")) - F.col("count")).alias(
            "below_bucket"
        ),
    )
    offset = F.col("below_bucket")
    median_buckets = histogram.where(
        contains_rank(lower_rank, offset) | contains_rank(upper_rank, offset)
    )
    median_buckets = materialize(median_buckets.drop("count"))

    candidates = (
        skew_join(values, median_buckets, [*keys, "bucket"])
        .groupBy(*median_buckets.columns, "value")
        .count()
    )
    ordered = OrderedGroups.of(candidates, [*keys, "bucket"], ["value"])
    ranked = ordered.sum_before(below_value=F.col("count")).rows
    offset = F.col("below_bucket") + F.col("below_value")
    return ranked.groupBy(*keys).agg(
        F.max(F.when(contains_rank(lower_rank, offset), F.col("value"))).alias(
            "lower_middle"
        ),
        F.max(F.when(contains_rank(upper_rank, offset), F.col("value"))).alias(
            "upper_middle"
        ),
    )
