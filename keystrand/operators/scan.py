"""Per-key window functions that stay parallel on skewed data.

A standard window sorts all rows of a key in one task. ``scan`` splits hot keys into slices, evaluates the window
within each slice, and merges in a correction from the key's other slices. The correction is one pre-aggregated
row per slice, so the input rows are still shuffled only once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keystrand.operators.skew import SLICE, Order, position, slice_hot_keys

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
# The (key, slice) struct is a null-safe join key. Its hash comes first to speed up sorting.
_SLICE_JOIN_KEYS = ["_cell_hash", "_cell"]


@dataclass(frozen=True)
class ScanFunction:
    """A window function decomposed into steps so that it can be evaluated per slice.

    within: computes the slice-local value, given the window over the slice's rows.
    summary: aggregates a slice, given each row's ``within`` value and sort key.
    across: computes the correction from other slices, given their summaries and the window over a key's slices.
    merge: combines the ``within`` value with the correction, which is null if there is none.
    finish: converts the merged value to the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce
    finish: Callable[[Column], Column] = lambda value: value


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    *passes: Mapping[str, ScanFunction],
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ascending ``order``, which must be unique per key.

    Each pass maps new column names to functions from this module and may reference columns from earlier passes.
    Null keys form one group. If ``keys`` is empty, all rows form one group.
    """
    sliced_df = slice_hot_keys(df, keys, order)
    if sliced_df is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        for columns in passes:
            df = df.withColumns(
                {name: fn.finish(fn.within(window)) for name, fn in columns.items()}
            )
        return df
    sliced_df = sliced_df.withColumns(
        dict(zip(_SLICE_JOIN_KEYS, (F.xxhash64(*keys, SLICE), F.struct(*keys, SLICE))))
    )
    for columns in passes:
        sliced_df = _scan_slices(sliced_df, keys, order, columns)
    return sliced_df.drop(SLICE, *_SLICE_JOIN_KEYS)


def _scan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Mapping[str, ScanFunction],
) -> DataFrame:
    local_cols = {name: f"_own_{name}" for name in columns}
    correction_cols = {name: f"_rest_{name}" for name in columns}
    slice_key = F.col("_cell")
    row_window = Window.partitionBy(*_SLICE_JOIN_KEYS).orderBy(*order)
    slice_window = Window.partitionBy(*[slice_key[key] for key in keys]).orderBy(
        slice_key[SLICE]
    )

    local_df = df.withColumns(
        {local_cols[name]: fn.within(row_window) for name, fn in columns.items()}
    )
    # Catalyst prunes the window from this branch unless a summary references its result.
    corrections_df = (
        local_df.where(F.col(SLICE).isNotNull())
        .groupBy(*_SLICE_JOIN_KEYS)
        .agg(
            *[
                fn.summary(F.col(local_cols[name]), position(order)).alias(
                    correction_cols[name]
                )
                for name, fn in columns.items()
            ]
        )
        .withColumns(
            {
                correction_cols[name]: fn.across(
                    F.col(correction_cols[name]), slice_window
                )
                for name, fn in columns.items()
            }
        )
    )
    # The window already partitioned and sorted the rows by the join keys, so only the corrections are shuffled.
    return (
        local_df.join(corrections_df, _SLICE_JOIN_KEYS, "left")
        .withColumns(
            {
                name: fn.finish(
                    fn.merge(F.col(local_cols[name]), F.col(correction_cols[name]))
                )
                for name, fn in columns.items()
            }
        )
        .drop(*local_cols.values(), *correction_cols.values())
    )


def lag(value: Column) -> ScanFunction:
    """Return the previous row's value, respecting nulls, or null for a key's first row."""
    wrapped = F.struct(value.alias("value"))
    return ScanFunction(
        within=lambda row_window: F.lag(wrapped).over(row_window),
        summary=lambda _, sort_key: F.max_by(wrapped, sort_key),
        across=lambda summary, slice_window: F.lag(summary).over(slice_window),
        finish=lambda merged: merged["value"],
    )


def lead(value: Column) -> ScanFunction:
    """Return the next row's value, respecting nulls, or null for a key's last row."""
    wrapped = F.struct(value.alias("value"))
    return ScanFunction(
        within=lambda row_window: F.lead(wrapped).over(row_window),
        summary=lambda _, sort_key: F.min_by(wrapped, sort_key),
        across=lambda summary, slice_window: F.lead(summary).over(slice_window),
        finish=lambda merged: merged["value"],
    )


def lag_array(value: Column, count: int) -> ScanFunction:
    """Return the previous ``count`` values as an array, nearest first and padded with nulls."""
    wrapped = F.struct(value.alias("value"))

    def fill_missing_lags(local_lags: Column, preceding_lags: Column) -> Column:
        available_lags = F.array_compact(local_lags)
        filled_lags = F.slice(
            F.concat(available_lags, preceding_lags, F.filter(local_lags, F.isnull)),
            1,
            count,
        )
        return F.when(
            preceding_lags.isNotNull() & local_lags[count - 1].isNull(), filled_lags
        ).otherwise(local_lags)

    return ScanFunction(
        within=lambda row_window: F.array(
            *[F.lag(wrapped, offset).over(row_window) for offset in range(1, count + 1)]
        ),
        summary=lambda local_lags, sort_key: F.array_compact(
            F.max_by(F.concat(F.array(wrapped), local_lags), sort_key)
        ),
        across=lambda tail, slice_window: F.flatten(
            F.reverse(F.collect_list(tail).over(slice_window.rowsBetween(-count, -1)))
        ),
        merge=fill_missing_lags,
        finish=lambda merged: merged["value"],
    )


def last_non_null_before(value: Column) -> ScanFunction:
    """Return the last non-null value in the preceding rows."""
    return ScanFunction(
        within=lambda row_window: F.last(value, ignorenulls=True).over(
            row_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda _, sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        across=lambda summary, slice_window: F.last(summary, ignorenulls=True).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        ),
    )


def max_before(value: Column) -> ScanFunction:
    """Return the maximum value in the preceding rows."""
    return replace(
        cumulative(value, F.max, F.greatest),
        within=lambda row_window: F.max(value).over(
            row_window.rowsBetween(*_PRECEDING_FRAME)
        ),
    )


def cumulative(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> ScanFunction:
    """Apply ``aggregate`` to all rows up to and including the current row.

    ``aggregate`` must be able to re-aggregate its own partial results, and ``combine`` must do the same for a pair.
    """

    def aggregate_preceding_slices(summary: Column, slice_window: WindowSpec) -> Column:
        return F.when(
            F.row_number().over(slice_window) > 1,
            aggregate(summary).over(slice_window.rowsBetween(*_PRECEDING_FRAME)),
        )

    return ScanFunction(
        within=lambda row_window: aggregate(value).over(
            row_window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=lambda _, sort_key: aggregate(value),
        across=aggregate_preceding_slices,
        merge=lambda local, correction: F.coalesce(
            combine(local, correction), local, correction
        ),
    )


def cumulative_sum(value: Column) -> ScanFunction:
    """Return the running sum including the current row. It is null until the first non-null value."""
    return cumulative(value, F.sum, lambda local, correction: local + correction)


def sum_over_key(value: Column) -> ScanFunction:
    """Return the sum over all rows with the same key."""
    return ScanFunction(
        within=lambda row_window: F.sum(value).over(
            row_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=lambda _, sort_key: F.sum(value),
        across=lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        merge=lambda local, total: F.coalesce(total, local),
    )


def row_number() -> ScanFunction:
    """Return the one-based row number within each key as a bigint."""
    return cumulative_sum(F.lit(1))
