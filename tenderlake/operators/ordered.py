"""Running aggregates over groups that may be too large for one task.

A window sends all rows of a key to one task. To avoid that, hot keys are range-partitioned into
slices by sort order. The window runs within each slice and is then combined with a carry-over
from the other slices, computed from a one-row-per-slice summary. Other keys use a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.operators.skew import (
    HOT_KEY_ROWS,
    max_salt_buckets,
    detect_hot_keys,
    null_safe_join,
)
from tenderlake.operators.snapshot import materialize

_SLICE_COLUMN = "_slice"
_UNSLICED = -1
_MIN_SLICES = 8


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must have no ties."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Range-partition hot groups into slices. With no keys, all rows form one hot group."""
        df = materialize(df)
        is_hot = detect_hot_keys(df, keys) if keys else F.lit(True)
        sliced = df.where(~is_hot).withColumn(_SLICE_COLUMN, F.lit(_UNSLICED))
        hot_df = df.where(is_hot)
        if num_rows := hot_df.count():
            num_slices = min(
                _MIN_SLICES + num_rows // HOT_KEY_ROWS,
                max_salt_buckets(df.sparkSession),
            )
            partitioned = hot_df.repartitionByRange(num_slices, *keys, *order)
            # Range boundaries are sampled, so materialize the slice ids to keep them stable.
            sliced = sliced.union(
                materialize(
                    partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
                )
            )
        return cls(sliced, keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows, with the aggregates added so far."""
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows; subsequent aggregates use only the rows that match."""
        return replace(self, sliced=self.sliced.where(condition))

    def sum_before(self, **values: Column) -> "OrderedGroups":
        """Add the sum of each value over the group's preceding rows; zero for the first row."""
        return self._running(
            values, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), F.asc
        )

    def max_before(self, **values: Column) -> "OrderedGroups":
        """Add the maximum of each value over the group's preceding rows.

        For a struct that begins with the sort columns, this is equivalent to ``lag``.
        """
        return self._running(values, F.max, F.greatest, F.asc)

    def min_after(self, **values: Column) -> "OrderedGroups":
        """Add the minimum of each value over the group's following rows."""
        return self._running(values, F.min, F.least, F.desc)

    def _running(
        self,
        values: dict[str, Column],
        aggregate: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
        direction: Callable[[Column | str], Column],
    ) -> "OrderedGroups":
        def build_preceding_window(partition_cols, order_cols):
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(direction, order_cols)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        within_slice = build_preceding_window([*self.keys, _SLICE_COLUMN], self.order)
        across_slices = build_preceding_window(self.keys, [_SLICE_COLUMN])
        carry_cols = {name: f"_carried_{name}" for name in values}
        summary = (
            self.sliced.where(F.col(_SLICE_COLUMN) != _UNSLICED)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *[
                    aggregate(value).alias(carry_cols[name])
                    for name, value in values.items()
                ]
            )
            .withColumns(
                {
                    c: aggregate(F.col(c)).over(across_slices)
                    for c in carry_cols.values()
                }
            )
        )
        running_aggs = {
            name: merge(aggregate(value).over(within_slice), F.col(carry_cols[name]))
            for name, value in values.items()
        }
        # Safe to broadcast: one row per slice plus one per hot key, and both counts are capped.
        joined = null_safe_join(
            self.sliced, F.broadcast(summary), [*self.keys, _SLICE_COLUMN], "left"
        )
        return replace(
            self, sliced=joined.withColumns(running_aggs).drop(*carry_cols.values())
        )
