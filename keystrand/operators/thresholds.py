"""Tune alert thresholds using the deltas between consecutive readings in each series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystrand.functions.numbers import is_finite
from keystrand.operators.alerts import SERIES_KEY, JumpRule, step, with_previous_reading
from keystrand.operators.scan import scan, sum_over_key, cumulative_sum
from keystrand.workspace import materialize


def sweep_thresholds(readings: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Count ``readings``, ``alerts`` and alerting ``sensors`` per kind and candidate threshold."""
    thresholds_by_col = {
        f"alerts_{i}": float(threshold) for i, threshold in enumerate(thresholds)
    }
    series_counts_df = (
        with_previous_reading(readings)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("readings"),
            *[
                F.count_if(JumpRule(threshold).fires()).alias(name)
                for name, threshold in thresholds_by_col.items()
            ],
        )
    )
    outcomes = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.sum("readings").alias("readings"),
            F.sum(name).alias("alerts"),
            F.count_if(F.col(name) > 0).alias("sensors"),
        )
        for name, threshold in thresholds_by_col.items()
    ]
    return (
        series_counts_df.groupBy("kind")
        .agg(F.array(*outcomes).alias("outcomes"))
        .select("kind", F.inline("outcomes"))
    )


def step_quantiles(
    readings: DataFrame, percents: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return the delta count ``n`` and an ``estimate`` within ``n / accuracy`` ranks per kind and percentile."""
    estimates = F.percentile_approx(
        "delta", [percent / 100 for percent in percents], accuracy
    )
    return (
        with_previous_reading(readings)
        .select("kind", _comparable_step().alias("delta"))
        .where(F.col("delta").isNotNull())
        .groupBy("kind")
        .agg(
            F.count("*").alias("n"),
            estimates.alias("estimate"),
            F.lit(list(percents)).alias("percent"),
        )
        .select("kind", "n", F.inline(F.arrays_zip("percent", "estimate")))
        .select("kind", "percent", "n", "estimate")
    )


def learn_thresholds(
    readings: DataFrame,
    history_until: int,
    percent: int = 95,
    min_history: int = 20,
    default: float = 1.0,
) -> DataFrame:
    """Learn a ``threshold`` per series from deltas up to ``history_until`` and evaluate it on later deltas.

    The threshold is the exact ``percent``-th percentile of the ``n_history`` deltas, or ``default`` if there
    are too few. ``learned_alerts`` and ``default_alerts`` count the later deltas above each threshold.
    """
    delta = F.col("delta")
    is_history = F.col("seq") <= history_until
    histogram_df = (
        with_previous_reading(readings)
        .withColumn("delta", _comparable_step())
        .groupBy(*SERIES_KEY, "delta")
        .agg(
            F.count(F.when(is_history, delta)).alias("past"),
            F.count(F.when(~is_history, delta)).alias("later"),
        )
    )
    history_count = F.col("past")
    ranked_df = scan(
        materialize(histogram_df, "step-histogram"),
        SERIES_KEY,
        ["delta"],
        {
            "rank": cumulative_sum(history_count),
            "n_history": sum_over_key(history_count),
        },
    )

    def reaches_percentile(rank: Column) -> Column:
        return rank * 100 >= F.col("n_history") * percent

    def count_holdout_deltas(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("later")).otherwise(0))

    has_enough_history = F.col("n_history") >= min_history
    percentile = F.min(F.when(reaches_percentile(F.col("rank")), delta))
    percentile_alerts = count_holdout_deltas(
        reaches_percentile(F.col("rank") - history_count)
    )
    default_alerts = count_holdout_deltas(delta > default)
    return ranked_df.groupBy(*SERIES_KEY, "n_history").agg(
        F.when(has_enough_history, percentile).otherwise(default).alias("threshold"),
        F.when(has_enough_history, percentile_alerts)
        .otherwise(default_alerts)
        .alias("learned_alerts"),
        default_alerts.alias("default_alerts"),
    )


def _comparable_step() -> Column:
    """Return the delta if it is finite and the previous reading is non-zero, otherwise null."""
    return F.when(is_finite(step()) & (F.col("prev_reading") != 0), step())
