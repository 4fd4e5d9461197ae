"""Reports for triaging jump alerts: classification by cause, grouping into episodes and top alerting sensors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keystrand.functions.numbers import DAY_MS, floor_to_period
from keystrand.operators.alerts import (
    ARRIVAL_ORDER,
    SERIES_KEY,
    JumpRule,
    jump_alerts,
    step,
    with_previous_reading,
)
from keystrand.operators.scan import lead, last_non_null_before, lag, lag_array, scan


def group_alert_episodes(readings: DataFrame, rule: JumpRule = JumpRule()) -> DataFrame:
    """Group a series' consecutive alerts into episodes with ``first_seq``, ``last_seq``, ``alerts`` and ``max_delta``."""
    with_episode_keys = scan(
        readings,
        SERIES_KEY,
        ARRIVAL_ORDER,
        {"prev_reading": lag(F.col("reading"))},
        {"last_quiet_seq": last_non_null_before(F.when(~rule.fires(), F.col("seq")))},
    )
    return (
        with_episode_keys.where(rule.fires())
        .groupBy(*SERIES_KEY, "last_quiet_seq")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("alerts"),
            F.max(step()).alias("max_delta"),
        )
        .select("first_seq", "last_seq", *SERIES_KEY, "alerts", "max_delta")
    )


def classify_alerts(readings: DataFrame, rule: JumpRule = JumpRule()) -> DataFrame:
    """Assign each alert a ``verdict`` based on its neighbouring readings.

    A ``return`` reverses the preceding jump, a ``spike`` is reversed by the next reading, and after a
    ``shift`` the series stays at the new level. Any other alert is ``unclear``.
    """

    def is_within_threshold(left_column: str, right_column: str) -> Column:
        return step(left_column, right_column) <= rule.threshold

    neighbours = {
        "earlier": lag_array(F.col("reading"), 2),
        "next_reading": lead(F.col("reading")),
    }
    verdict = (
        F.when(
            rule.fires("two_back", "prev_reading")
            & is_within_threshold("two_back", "reading"),
            "return",
        )
        .when(is_within_threshold("prev_reading", "next_reading"), "spike")
        .when(is_within_threshold("reading", "next_reading"), "shift")
        .otherwise("unclear")
    )
    return (
        scan(readings, SERIES_KEY, ARRIVAL_ORDER, neighbours)
        .withColumns(
            {"prev_reading": F.col("earlier")[0], "two_back": F.col("earlier")[1]}
        )
        .where(rule.fires())
        .select("seq", *SERIES_KEY, verdict.alias("verdict"))
    )


def compare_alert_orderings(
    readings: DataFrame, rule: JumpRule = JumpRule()
) -> DataFrame:
    """Return readings that alert in arrival order (``by_arrival``), event-time order (``by_time``, nulls last) or both."""
    event_time_order = [F.col("event_ms").isNull(), "event_ms", "seq"]
    by_arrival = (
        with_previous_reading(readings)
        .withColumn("by_arrival", rule.fires())
        .drop("prev_reading")
    )
    return (
        with_previous_reading(by_arrival, event_time_order)
        .select("seq", *SERIES_KEY, "by_arrival", rule.fires().alias("by_time"))
        .where(F.col("by_arrival") | F.col("by_time"))
    )


def top_sensors_by_alerts(
    readings: DataFrame, rule: JumpRule = JumpRule(), top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` sensors by alert count per event-time day, breaking ties by lowest sensor id."""
    rank_window = Window.partitionBy("day_ms").orderBy(F.desc("alerts"), "sensor_id")
    return (
        jump_alerts(readings, rule)
        .where(F.col("sensor_id").isNotNull() & F.col("event_ms").isNotNull())
        .groupBy(
            floor_to_period(F.col("event_ms"), DAY_MS).alias("day_ms"), "sensor_id"
        )
        .agg(F.count("*").alias("alerts"))
        .select(
            "day_ms",
            F.row_number().over(rank_window).alias("place"),
            "sensor_id",
            "alerts",
        )
        # Spark applies this limit in each task before the shuffle, so a high-volume day does not cause skew.
        .where(F.col("place") <= top_n)
    )
