"""General operators over keyed, ordered rows. Null keys form one group and strings are compared exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from keystrand.functions.numbers import to_bigint_checked, to_wide_decimal
from keystrand.operators.scan import (
    lead,
    last_non_null_before,
    lag,
    row_number,
    scan,
    cumulative_sum,
)
from keystrand.operators.skew import Order, position

_NUM_SKETCH_GROUPS = 256


class SumColumn:
    """A column to sum. Integers are widened to decimal to avoid overflow in intermediate sums."""

    def __init__(self, df: DataFrame, name: str):
        self._is_integer = isinstance(df.schema[name].dataType, IntegralType)
        self.value = to_wide_decimal(F.col(name)) if self._is_integer else F.col(name)

    def result(self, total: Column) -> Column:
        return to_bigint_checked(total) if self._is_integer else total


def running_total(
    df: DataFrame, keys: Sequence[str], order: Order, value_col: str
) -> DataFrame:
    """Add ``total``, the cumulative sum of ``value_col`` per key, including the current row.

    Nulls are ignored, and the total is null until the key's first non-null value. Integer totals are exact and
    fail the job on 64-bit overflow.
    """
    sum_col = SumColumn(df, value_col)
    totals_df = scan(df, keys, order, {"total": cumulative_sum(sum_col.value)})
    return totals_df.withColumn("total", sum_col.result(F.col("total")))


def final_totals(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key, with ``value_col`` replaced by its sum (the final running total)."""
    sum_col = SumColumn(df, value_col)
    return df.groupBy(*keys).agg(sum_col.result(F.sum(sum_col.value)).alias(value_col))


def last_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the last row per key by ``order`` (nulls first). Rows are partially aggregated before the shuffle."""
    non_key_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*non_key_cols), position(order)).alias("_last")
    )
    return latest_df.select(*keys, "_last.*").select(*df.columns)


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same ``value_col`` within a key.

    The output has the keys, ``value_col`` and ``run_length``. ``run_first``, ``run_last`` and ``run_next`` hold
    the ``order_col`` values of the run's first row, its last row and the following row.
    """
    current_row = F.struct(order_col, value_col)
    row_num = F.col("_number")

    def is_run_boundary(adjacent_col: str) -> Column:
        return F.col(adjacent_col).isNull() | ~F.col(adjacent_col)[
            value_col
        ].eqNullSafe(F.col(value_col))

    start_marker = F.when(is_run_boundary("_before"), F.struct(order_col, row_num))
    scanned_df = scan(
        df.select(*keys, order_col, value_col),
        keys,
        [order_col],
        {
            "_before": lag(current_row),
            "_after": lead(current_row),
            "_number": row_number(),
        },
        {"_opened": last_non_null_before(start_marker)},
    )
    run_start = F.coalesce(start_marker, "_opened")
    return scanned_df.where(is_run_boundary("_after")).select(
        *keys,
        value_col,
        (row_num - run_start["_number"] + 1).alias("run_length"),
        run_start[order_col].alias("run_first"),
        F.col(order_col).alias("run_last"),
        F.col("_after")[order_col].alias("run_next"),
    )


def midpoint(df: DataFrame, column: str) -> int:
    """Return the mean of an integer column's minimum and maximum, rounded down, or 0 for empty input."""
    return equal_width_boundaries(df, column, 2)[0]


def equal_width_boundaries(df: DataFrame, column: str, num_bins: int) -> list[int]:
    """Return split points, rounded down, for equal-width bins of an integer column, or zeros for empty input."""
    min_val, max_val = df.agg(F.min(column), F.max(column)).first()
    return [
        0 if min_val is None else min_val + (max_val - min_val) * i // num_bins
        for i in range(1, num_bins)
    ]


def find_hot_keys(df: DataFrame, key_col: str, share: float = 0.015) -> DataFrame:
    """Return the values of a string column, including null, that occur in roughly ``share`` of all rows or more.

    A single pass with a frequent-items sketch computes ``hot_key``, ``estimate`` and the exact ``total_rows``.
    The estimation error is less than ``share * total_rows / 10``.
    """
    # Prefix non-null keys so that the empty string can be used as the null sentinel.
    encoded_key = F.coalesce(F.concat(F.lit("="), F.col(key_col)), F.lit(""))
    max_items_tracked = F.lit(int(40 / share))
    sketch = F.call_function("approx_top_k_accumulate", encoded_key, max_items_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(int(2 / share))
    )
    return (
        # Aggregate in two stages so that no single task has to merge every partition's sketch.
        df.groupBy(F.spark_partition_id() % _NUM_SKETCH_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(F.inline("top"), "total_rows")
        .where(F.col("count") >= share * F.col("total_rows"))
        .select(
            F.when(F.col("item") != "", F.substr("item", F.lit(2))).alias("hot_key"),
            F.col("count").alias("estimate"),
            "total_rows",
        )
    )
