"""Exact numeric and timestamp expressions that handle nulls, non-finite values and overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def is_finite(value: Column) -> Column:
    """Return true unless ``value`` is null, NaN or infinite; never null. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Return ``value > threshold``, or false if ``value`` is NaN (as in IEEE 754) or null."""
    return value.isNotNull() & ~F.isnan(value) & (value > threshold)


def to_wide_decimal(value: Column) -> Column:
    """Cast a bigint to a decimal wide enough to be summed in any order without overflow."""
    return value.cast("decimal(28,0)")


def to_bigint_checked(total: Column) -> Column:
    """Cast a decimal total to bigint, raising an error on overflow regardless of ANSI mode."""
    overflow_error = F.raise_error(
        F.concat(F.lit("total overflows 64 bits: "), total.cast("string"))
    )
    return F.when(
        total.isNotNull(), F.coalesce(total.try_cast("bigint"), overflow_error)
    )


def floor_to_period(millis: Column, period_ms: int) -> Column:
    """Round ``millis`` down to a multiple of ``period_ms``, returning null on 64-bit overflow."""
    return F.try_subtract(millis, F.pmod(millis, F.lit(period_ms)))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        (floor_to_period(F.unix_millis(timestamp), DAY_MS) / DAY_MS).cast("int")
    )
