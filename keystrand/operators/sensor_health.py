"""Sensor fault detection and capacity metrics not covered by the jump rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystrand.functions.numbers import (
    DAY_MS,
    HOUR_MS,
    floor_to_period,
    is_finite,
    to_bigint_checked,
    to_wide_decimal,
)
from keystrand.functions.text import serialize_key
from keystrand.operators.alerts import ARRIVAL_ORDER, SERIES_KEY
from keystrand.operators.keyed import find_consecutive_runs
from keystrand.operators.scan import cumulative, max_before, last_non_null_before, scan
from keystrand.workspace import materialize

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14
# Dividing by a power of two is exact, and this scale lets 2^64 of the largest doubles be summed without overflow.
_OVERFLOW_SCALE = 2.0**64


def find_stuck_runs(readings: DataFrame, min_length: int = 10) -> DataFrame:
    """Find runs of at least ``min_length`` equal readings per series. Non-finite readings do not break a run."""
    reading = F.col("reading")
    finite_df = readings.where(is_finite(reading)).withColumn(
        "reading", F.when(reading == 0, 0.0).otherwise(reading)
    )
    return (
        find_consecutive_runs(finite_df, SERIES_KEY, "seq", "reading")
        .where(F.col("run_length") >= min_length)
        .withColumnsRenamed({"run_first": "first_seq", "run_last": "last_seq"})
        .select("first_seq", "last_seq", *SERIES_KEY, "reading", "run_length")
    )


def lateness_stats(readings: DataFrame) -> DataFrame:
    """Measure how far arrival order deviates from event-time order for each sensor.

    ``backsteps`` counts readings older than the previous timestamped reading. ``late`` counts readings behind the
    maximum event time so far, and ``max_lag_ms`` is the largest such lag. ``untimed`` counts missing timestamps.
    """
    event_time = F.col("event_ms")
    is_late = event_time < F.col("newest_ms")
    lag_ms = F.when(
        is_late, to_bigint_checked(to_wide_decimal(F.col("newest_ms")) - event_time)
    ).otherwise(0)
    return (
        scan(
            readings,
            ["sensor_id"],
            ARRIVAL_ORDER,
            {
                "prev_ms": last_non_null_before(event_time),
                "newest_ms": max_before(event_time),
            },
        )
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(event_time.isNull()).alias("untimed"),
            F.count_if(event_time < F.col("prev_ms")).alias("backsteps"),
            F.count_if(is_late).alias("late"),
            F.max(lag_ms).alias("max_lag_ms"),
        )
    )


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Compute counts and the min, max and mean finite reading per series and event-time hour. Supports streaming."""
    finite_reading = F.when(is_finite(F.col("reading")), F.col("reading"))
    mean = F.avg(finite_reading)
    scaled_mean = F.avg(finite_reading / _OVERFLOW_SCALE) * _OVERFLOW_SCALE
    return (
        readings.where(F.col("event_ms").isNotNull())
        .groupBy(
            *SERIES_KEY, floor_to_period(F.col("event_ms"), HOUR_MS).alias("hour_ms")
        )
        .agg(
            F.count("*").alias("readings"),
            F.count(finite_reading).alias("usable"),
            F.min(finite_reading).alias("min_reading"),
            F.max(finite_reading).alias("max_reading"),
            F.when(is_finite(mean), mean).otherwise(scaled_mean).alias("mean_reading"),
        )
    )


def series_growth(readings: DataFrame) -> DataFrame:
    """Count ``readings`` and estimate ``active_series`` and cumulative ``known_series`` per event-time day.

    The alert stream keeps one state entry per known series, so this tracks its state growth.
    """
    daily_df = (
        readings.where(F.col("event_ms").isNotNull())
        .groupBy(floor_to_period(F.col("event_ms"), DAY_MS).alias("day_ms"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(serialize_key(SERIES_KEY), _SKETCH_BITS).alias("active"),
        )
    )
    cumulative_sketch = cumulative(F.col("active"), F.hll_union_agg, F.hll_union)
    return scan(
        materialize(daily_df, "daily-sketches"),
        [],
        ["day_ms"],
        {"known": cumulative_sketch},
    ).select(
        "day_ms",
        "readings",
        F.hll_sketch_estimate("active").alias("active_series"),
        F.hll_sketch_estimate("known").alias("known_series"),
    )
