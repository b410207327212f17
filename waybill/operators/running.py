"""Skew-safe window functions that never process an entire hot key in one task.

The functions operate on rows sliced by ``skew.with_slices``. The window is evaluated within each slice. Each slice of
a hot key is also aggregated to one row, and those few rows propagate the aggregate across slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.joins import fits_broadcast
from waybill.operators.skew import SLICE_COLUMN, with_slices
from waybill.session import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with a function that combines its cross-slice and within-slice results."""

    value: Column
    aggregate: Callable[[Column], Column]
    frame: tuple[int, int]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define a sum over the key's preceding rows, which is 0 for its first row."""
    return RunningAggregate(
        value,
        F.sum,
        _PRECEDING_FRAME,
        lambda carry, local: F.zeroifnull(carry) + F.zeroifnull(local),
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a maximum over the key's preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, _PRECEDING_FRAME, F.greatest)


def sum_overall(value: Column) -> RunningAggregate:
    """Define a sum over all of the key's rows."""
    return RunningAggregate(value, F.sum, _UNBOUNDED_FRAME, F.coalesce)


def max_overall(value: Column) -> RunningAggregate:
    """Define a maximum over all of the key's rows, ignoring nulls."""
    return RunningAggregate(value, F.max, _UNBOUNDED_FRAME, F.coalesce)


def with_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key. ``keys`` must be non-null; ``keys`` and ``order`` must match those used for slicing."""
    slice_totals_df = (
        sliced_df.filter(F.col(SLICE_COLUMN).isNotNull())
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    carry_columns = {
        f"_carried_{name}": spec.aggregate(F.col(name)).over(
            cross_slice_window.rowsBetween(*spec.frame)
        )
        for name, spec in aggregates.items()
    }
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    local_columns = {
        name: spec.aggregate(spec.value).over(slice_window.rowsBetween(*spec.frame))
        for name, spec in aggregates.items()
    }

    # Safe to broadcast: one row per hot key slice, so at most 2 * MAX_SLICES rows regardless of input size.
    carry_df = F.broadcast(slice_totals_df.withColumns(carry_columns).drop(*aggregates))
    return (
        sliced_df.withColumns(local_columns)
        .join(carry_df, [*keys, SLICE_COLUMN], "left")
        .withColumns(
            {
                name: spec.combine(F.col(f"_carried_{name}"), F.col(name))
                for name, spec in aggregates.items()
            }
        )
        .drop(*carry_columns)
    )


def with_sum_before(
    df: DataFrame, order: Sequence[str], output_column: str, value: Column
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows. Inputs measured to fit the broadcast threshold are not sliced."""
    if fits_broadcast(df):
        preceding_window = (
            Window.partitionBy(SLICE_COLUMN)
            .orderBy(*order)
            .rowsBetween(*_PRECEDING_FRAME)
        )
        # Spark would warn about an unpartitioned window if the slice column were a constant.
        single_slice_df = df.coalesce(1).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
        return single_slice_df.withColumn(
            output_column, F.zeroifnull(F.sum(value).over(preceding_window))
        ).drop(SLICE_COLUMN)
    return with_running_aggregates(
        with_slices(df, [], order), [], order, **{output_column: sum_before(value)}
    ).drop(SLICE_COLUMN)


def with_row_numbers(
    df: DataFrame, order: Sequence[str], output_column: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1`` in the given order, regardless of input partitioning."""
    counted_df = with_sum_before(df, order, "_earlier", F.lit(1))
    return counted_df.withColumn(output_column, F.col("_earlier") + (after + 1)).drop(
        "_earlier"
    )


def filter_changed_rows(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Keep each key's first row and every row whose ``tracked_columns`` differ from the previous row.

    Adds a ``previous`` struct with the previous row's tracked values, which is null for a key's first row.
    """
    tracked_values = F.struct(*tracked_columns)
    sortable_values = F.struct(
        F.struct(*order).alias("place"), tracked_values.alias("values")
    )
    return (
        with_running_aggregates(
            sliced_df, keys, order, previous=max_before(sortable_values)
        )
        .withColumn("previous", F.col("previous.values"))
        .filter(~tracked_values.eqNullSafe(F.col("previous")))
    )


def with_version_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return the rows kept by ``filter_changed_rows``, with a ``version_no`` that starts at 1 for each key."""
    changes_df = materialize(
        filter_changed_rows(with_slices(df, keys, order), keys, order, tracked_columns)
    )
    counted_df = with_running_aggregates(
        changes_df, keys, order, version_no=sum_before(F.lit(1))
    )
    return counted_df.withColumn(
        "version_no", (F.col("version_no") + 1).cast("int")
    ).drop(SLICE_COLUMN)
