"""Skew-tolerant window functions over ordered groups of any size.

``Window.partitionBy(key)`` sends all rows of a key to one task. A ``Timeline`` range-partitions
each skewed key into slices, evaluates the window within each slice, and then merges in the partial
aggregates of the key's other slices. These take one small row per slice, so the data is shuffled
once, and non-skewed keys cost the same as in a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventmere.functions.values import evaluate_once
from eventmere.operators.joins import join_null_safe
from eventmere.operators.skew import find_skewed_keys


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed slice by slice.

    ``over`` evaluates it both within a slice and across the partial aggregates of a key's slices.
    ``summarise`` aggregates a slice to one value. ``merge`` combines a row's within-slice result
    with the cross-slice result.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowMeasure:
    """Sum ``value`` over the preceding rows; 0 if there are no non-null values."""
    return WindowMeasure(
        value,
        over=lambda column, window: F.coalesce(
            F.sum(column).over(_earlier(window)), F.lit(0)
        ),
        summarise=lambda column, _: F.sum(column),
        merge=lambda within_slice, cross_slice: within_slice
        + F.coalesce(cross_slice, F.lit(0)),
    )


def count_before() -> WindowMeasure:
    """Count the preceding rows."""
    return sum_before(F.lit(1))


def group_sum(value: Column) -> WindowMeasure:
    """Sum ``value`` over all rows of the key; null if there are no non-null values."""
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return WindowMeasure(
        value,
        over=lambda column, window: F.sum(column).over(window.rowsBetween(*full_frame)),
        summarise=lambda column, _: F.sum(column),
        merge=lambda within_slice, cross_slice: F.coalesce(cross_slice, within_slice),
    )


def max_before(value: Column) -> WindowMeasure:
    """Get the maximum ``value`` among the preceding rows."""
    return WindowMeasure(
        value,
        over=lambda column, window: F.max(column).over(_earlier(window)),
        summarise=lambda column, _: F.max(column),
        merge=F.greatest,
    )


def first_before(value: Column) -> WindowMeasure:
    """Get the first non-null ``value`` among the preceding rows."""
    return WindowMeasure(
        value,
        over=lambda column, window: F.first(column, ignorenulls=True).over(
            _earlier(window)
        ),
        summarise=lambda column, sort_key: F.min_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        merge=lambda within_slice, cross_slice: F.coalesce(cross_slice, within_slice),
    )


def last_before(value: Column) -> WindowMeasure:
    """Get the last non-null ``value`` among the preceding rows."""
    return WindowMeasure(
        value,
        over=lambda column, window: F.last(column, ignorenulls=True).over(
            _earlier(window)
        ),
        summarise=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Get ``columns`` from the next row as a struct; null for a key's last row."""
    return WindowMeasure(
        F.struct(*columns),
        over=lambda column, window: F.lead(column).over(window),
        summarise=F.min_by,
        merge=F.coalesce,
    )


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``. Chained steps share one shuffle."""

    placed: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_heavy_keys: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Timeline":
        """Create a timeline, sampling ``df`` to choose the slice boundaries.

        The ``order_by`` columns sort ascending, nulls first, and must uniquely identify a row
        within its key. If ``keys`` is empty, all rows form one group.
        """
        skewed_keys = find_skewed_keys(df, keys, order_by)
        if skewed_keys is not None:
            df = skewed_keys.with_slice(df, "_slice", order_by)
        sliced_df = df.withColumn(
            "_slice",
            evaluate_once(F.lit(0) if skewed_keys is None else F.col("_slice")),
        )
        return cls(sliced_df, tuple(keys), tuple(order_by), skewed_keys is not None)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, with the columns added so far."""
        return self.placed.drop("_slice")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply ``func``, which may add columns or filter rows but must keep existing columns."""
        return replace(self, placed=func(self.placed))

    def where(self, condition: Column) -> "Timeline":
        """Filter rows by ``condition``; later measures see only the matching rows."""
        return replace(self, placed=self.placed.where(condition))

    def annotate(self, **measures: WindowMeasure) -> "Timeline":
        """Add one column for each measure."""
        window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        within_slice_df = self.placed.withColumns(
            {
                name: measure.over(measure.value, window)
                for name, measure in measures.items()
            }
        )
        if not self.has_heavy_keys:
            return replace(self, placed=within_slice_df)
        cross_slice_df = F.broadcast(self._handover(measures))
        joined_df = join_null_safe(
            within_slice_df, cross_slice_df, [*self.keys, "_slice"], "left"
        )
        merged_cols = {
            name: measure.merge(F.col(name), F.col("_across")[name])
            for name, measure in measures.items()
        }
        return replace(self, placed=joined_df.withColumns(merged_cols).drop("_across"))

    def per_block(
        self, block_col: str, func: Callable[[DataFrame, list[str]], DataFrame]
    ) -> DataFrame:
        """Apply a grouped transformation per key and ``block_col`` value.

        ``func`` receives a DataFrame and its grouping columns. The blocks of a non-skewed key are
        already in one partition, so only rows with skewed keys are reshuffled.
        """
        non_skewed_df = func(
            self.placed.where(F.col("_slice") == 0), [*self.keys, "_slice", block_col]
        )
        if not self.has_heavy_keys:
            return non_skewed_df.drop("_slice")
        skewed_df = self.where(F.col("_slice") > 0).rows.repartition(
            *self.keys, block_col
        )
        return non_skewed_df.drop("_slice").unionByName(
            func(skewed_df, [*self.keys, block_col])
        )

    def _handover(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute the cross-slice results, bounded to one row per slice of each skewed key."""
        sort_key = F.struct(*self.order)
        partial_df = (
            self.placed.where(F.col("_slice") > 0)
            .groupBy(*self.keys, "_slice")
            .agg(
                *(
                    m.summarise(m.value, sort_key).alias(name)
                    for name, m in measures.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys, F.col("_slice") > 0).orderBy("_slice")
        cross_slice_cols = [
            m.over(F.col(name), window).alias(name) for name, m in measures.items()
        ]
        return partial_df.select(
            *self.keys, "_slice", F.struct(*cross_slice_cols).alias("_across")
        )
