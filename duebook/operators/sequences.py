"""Skew-resistant running aggregates and previous/next value lookups within a key.

A window partitioned by key sorts all rows of a hot key in one task. Here the rows of hot keys are
range-partitioned by key *and* sort order, which splits each key into contiguous, evenly sized
slices. The window runs per slice, and one summary row per slice supplies the aggregate of the
preceding or following slices. Every other key is a single slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    zeroifnull,
)

from duebook.operators.hot_keys import HotKeys
from duebook.operators.sizing import task_count
from duebook.storage import materialize

_SLICE, _HOT = "_slice", "_hot"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all rows with the same key that strictly precede, or follow, each row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order: Sequence[Column]
    ) -> Column:
        sort_order = [column.desc() for column in order] if self.looks_ahead else order
        window = Window.partitionBy(*keys).orderBy(*sort_order)
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda local, offset: zeroifnull(local) + zeroifnull(offset)
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over preceding rows: the previous non-null value, if values ascend."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over following rows: the next non-null value, if values ascend."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key and split into slices small enough for one task."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]
    tasks: int
    has_hot_keys: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> "Sequences":
        """Split ``df`` into slices. ``order`` is ascending, nulls first, and must have no ties."""
        source_df = materialize(df)
        hot_keys = HotKeys.of(source_df, keys)
        num_tasks = task_count(source_df)
        hash_bucket = pmod(F.hash(*keys), num_tasks)
        sliced_df = source_df.where(~hot_keys.is_hot).withColumns(
            {_SLICE: hash_bucket, _HOT: lit(False)}
        )
        if hot_keys:
            hot_df = source_df.where(hot_keys.is_hot).repartitionByRange(
                num_tasks, *keys, *order
            )
            # Range boundaries are nondeterministic. Materialize so all steps and retries share them.
            hot_slices_df = materialize(hot_df.withColumn(_SLICE, spark_partition_id()))
            sliced_df = sliced_df.union(hot_slices_df.withColumn(_HOT, lit(True)))
        return cls(sliced_df, keys, order, num_tasks, bool(hot_keys))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE, _HOT)

    def where(self, condition: Column) -> "Sequences":
        return replace(self, sliced=self.sliced.where(condition))

    def with_running(self, **aggregates: RunningAggregate) -> "Sequences":
        """Add one column per running aggregate."""
        slice_keys = [*self.keys, _SLICE]
        # Hash partitioning on the slice ID would put several slices of a hot key into one task.
        df = self.sliced.repartitionById(self.tasks, _SLICE)
        if self.has_hot_keys:
            # Small enough to broadcast: one row per hot key, plus one per partition boundary.
            offsets_df = broadcast(self._carried(aggregates))
            df = df.join(offsets_df, struct(*slice_keys) == col("_heir"), "left")
        running_columns = [
            agg.combine(
                agg.over(agg.value, slice_keys, self.order),
                col(f"_carried.{name}") if self.has_hot_keys else lit(None),
            ).alias(name)
            for name, agg in aggregates.items()
        ]
        return replace(self, sliced=df.select(*self.sliced.columns, *running_columns))

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each slice of a hot key, aggregate the key's preceding or following slices."""
        slice_totals = (
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        )
        offsets = (
            agg.over(col(name), self.keys, [col(_SLICE)]).alias(name)
            for name, agg in aggregates.items()
        )
        summary_df = (
            self.sliced.where(_HOT).groupBy(*self.keys, _SLICE).agg(*slice_totals)
        )
        return summary_df.select(
            struct(*self.keys, _SLICE).alias("_heir"),
            struct(*offsets).alias("_carried"),
        )
