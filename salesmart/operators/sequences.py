"""Skew-tolerant running totals and lag/lead values over ordered groups of any size.

A plain window sorts each group in one task. Here skewed groups are split into consecutive slices. A window runs
over each slice, and one summary row per slice carries the running state across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup
from salesmart.operators.skew import SLICE_COLUMN, SkewedGroups

_VALUES_PER_SLICE = 2**16


@dataclass(frozen=True)
class RunningCalculation:
    """A window calculation that runs per slice and is combined with state carried over from other slices."""

    in_slice: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def running_sum(value: Column) -> RunningCalculation:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return RunningCalculation(
        in_slice=lambda rows: F.sum(value).over(_cumulative_frame(rows)),
        summarize=lambda sort_key: F.sum(value),
        carry=lambda summary, slice_window: F.sum(summary).over(
            _preceding_frame(slice_window)
        ),
        combine=lambda local_sum, carried_sum: local_sum
        + F.coalesce(carried_sum, F.lit(0)),
    )


def running_count() -> RunningCalculation:
    """Compute the 1-based row number within each group."""
    return running_sum(F.lit(1))


def lag_value(value: Column) -> RunningCalculation:
    """Get the previous row's value, or null for the first row. Nullable values must be wrapped in a struct."""
    return RunningCalculation(
        in_slice=lambda rows: F.lag(value).over(rows),
        summarize=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda summary, slice_window: F.lag(summary).over(slice_window),
    )


def lead_value(value: Column) -> RunningCalculation:
    """Get the next row's value, or null for the last row. `value` must be non-null."""
    return RunningCalculation(
        in_slice=lambda rows: F.lead(value).over(rows),
        summarize=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda summary, slice_window: F.lead(summary).over(slice_window),
    )


def last_non_null(value: Column) -> RunningCalculation:
    """Forward-fill with the last non-null value up to and including the current row."""
    return RunningCalculation(
        in_slice=lambda rows: F.last(value, ignorenulls=True).over(
            _cumulative_frame(rows)
        ),
        summarize=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, slice_window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(slice_window)
        ),
    )


def with_running_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningCalculation,
) -> DataFrame:
    """Add running calculations over each group of `keys`, or over the whole table if `keys` is empty.

    Rows are sorted ascending by `order` with nulls first; `keys` and `order` should uniquely identify a row.
    Slice boundaries are sampled at random, so slices stay balanced however keys and times are distributed.
    `rows` is shuffled once but scanned several times, so pass a materialized table.
    """
    return with_running_columns_by_slice(
        rows, SkewedGroups.of(rows, keys, order), **columns
    )


def with_running_columns_by_slice(
    rows: DataFrame,
    skewed_groups: SkewedGroups,
    stored: DataFrame | None = None,
    **columns: RunningCalculation,
) -> DataFrame:
    """Like `with_running_columns`, for rows derived from a table whose skewed groups are already known.

    If `rows` only adds columns to a materialized table, pass that table as `stored` so `rows` is computed only once.
    """
    keys = skewed_groups.keys
    order = skewed_groups.order
    if keys and not skewed_groups.most_cuts:
        return _apply_windows(rows, keys, order, columns)
    # Only skewed groups need carry values. Their slice count is bounded, so the values are safe to broadcast.
    skewed_rows, _ = skewed_groups.split(rows if stored is None else stored)
    carry_values = _compute_carry_values(
        skewed_groups.sliced(skewed_rows), keys, order, columns
    )
    return _apply_carry_values(
        skewed_groups.sliced(rows), F.broadcast(carry_values), keys, order, columns
    )


def with_running_columns_by_value(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    **columns: RunningCalculation,
) -> DataFrame:
    """Like `with_running_columns`, for a table with one row per group and integer value, such as a histogram.

    Slices are fixed-width ranges of `value_column`, so no sampling is needed and the result is evaluated
    lazily.
    """
    sliced = rows.withColumn(
        SLICE_COLUMN, F.floor(F.col(value_column) / _VALUES_PER_SLICE)
    )
    return _apply_carry_values(
        sliced,
        _compute_carry_values(sliced, keys, [value_column], columns),
        keys,
        [value_column],
        columns,
    )


def _apply_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningCalculation],
) -> DataFrame:
    # Spark compares an 8-byte sort prefix before comparing whole rows. IDs share that prefix, so lead with a hash.
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    return rows.withColumns(
        {name: calculation.in_slice(window) for name, calculation in columns.items()}
    )


def _compute_carry_values(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningCalculation],
) -> DataFrame:
    summaries = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        *[
            calculation.summarize(F.struct(*order)).alias(name)
            for name, calculation in columns.items()
        ]
    )
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    carry_columns = [
        calculation.carry(F.col(name), slice_window).alias(_carry_column_name(name))
        for name, calculation in columns.items()
    ]
    return summaries.select(*keys, SLICE_COLUMN, *carry_columns)


def _apply_carry_values(
    sliced: DataFrame,
    carry_values: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningCalculation],
) -> DataFrame:
    slice_results = _apply_windows(sliced, [*keys, SLICE_COLUMN], order, columns)
    combined = lookup(slice_results, carry_values, [*keys, SLICE_COLUMN]).withColumns(
        {
            name: calculation.combine(F.col(name), F.col(_carry_column_name(name)))
            for name, calculation in columns.items()
        }
    )
    return combined.drop(SLICE_COLUMN, *map(_carry_column_name, columns))


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
