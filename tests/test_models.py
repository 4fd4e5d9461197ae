"""Model tests on synthetic time series with known ground truth."""

import math
import random
import statistics

import pytest

from keystrand.functions.numbers import DAY_MS
from keystrand.models.forecast import mean_losses
from keystrand.plans.learning import (
    next_reading_forecast,
    sensor_anomaly_scores,
    sensor_behaviour_clusters,
)
from tests.odd_tables import write_tables
from tests.sequential import group_readings_by_series
from tests.support import collect_tuples

STEPS, STEP_MS = 1200, 600_000


def generate_climate_readings(offset_fn):
    """Generate one sensor's temperature and humidity readings with a daily cycle and inversely correlated noise."""
    rng, rows = random.Random(0), []
    for step in range(STEPS):
        event_ms = step * STEP_MS
        noise = rng.uniform(-1, 1)
        daily_cycle = math.sin(2 * math.pi * event_ms / DAY_MS + 1)
        temp_offset, humidity_offset = offset_fn(step, noise)
        rows.append(
            (
                2 * step,
                "s",
                "temperature",
                20 + 8 * daily_cycle + noise + temp_offset,
                event_ms,
            )
        )
        rows.append(
            (
                2 * step + 1,
                "s",
                "humidity",
                50 - 5 * daily_cycle - 2 * noise + rng.gauss(0, 0.1) + humidity_offset,
                event_ms,
            )
        )
    return {"sensor_readings": rows}


def collect_anomalies(spark, data_dir, offset_fn):
    scores_df = sensor_anomaly_scores(
        spark, write_tables(data_dir, generate_climate_readings(offset_fn))
    )
    return {
        (seq // 2, kind)
        for seq, kind in collect_tuples(
            scores_df.where("is_anomaly").select("seq", "kind")
        )
    }


def test_daily_seasonality_is_not_flagged(spark, tmp_path):
    assert not collect_anomalies(spark, tmp_path, lambda step, noise: (0, 0))


def test_detects_slow_drift_within_daily_range(spark, tmp_path):
    anomalies = collect_anomalies(
        spark, tmp_path, lambda step, noise: (min(max(step - 1000, 0) * 0.05, 5), 0)
    )
    assert {(step, "temperature") for step in range(1100, STEPS)} <= anomalies
    assert min(anomalies)[0] > 1000


def test_detects_broken_correlation_between_kinds_with_in_range_values(spark, tmp_path):
    anomalies = collect_anomalies(
        spark, tmp_path, lambda step, noise: (0, 4 * noise if step >= 1100 else 0)
    )
    assert len(anomalies) > 60
    assert all(step >= 1100 and kind == "humidity" for step, kind in anomalies)


@pytest.mark.parametrize(
    "value",
    [
        lambda step, rng: rng.choices([23.3, 24.3, 25.3], [1, 6, 1])[0],
        lambda step, rng: 24.0 if step < 520 else rng.gauss(24, 0.5),
    ],
    ids=["three values", "stuck for most of its history"],
)
def test_near_constant_series_is_flagged_only_for_spikes_and_drift(
    spark, tmp_path, value
):
    rng = random.Random(0)
    faults = {700: 9, 800: -9} | {
        step: (step - 1100) / 10 for step in range(1100, STEPS)
    }
    rows = [
        (step, "s", "k", value(step, rng) + faults.get(step, 0), step * STEP_MS)
        for step in range(STEPS)
    ]
    scores_df = sensor_anomaly_scores(
        spark, write_tables(tmp_path, {"sensor_readings": rows})
    )
    anomalies = {row.seq for row in scores_df.where("is_anomaly").collect()}
    assert {700, 800, *range(1160, STEPS)} <= anomalies and len(
        anomalies - faults.keys()
    ) < 0.01 * 500


def test_stable_series_have_low_false_positive_rate(spark, sample_dir):
    flags = dict(
        collect_tuples(
            sensor_anomaly_scores(spark, sample_dir).select("seq", "is_anomaly")
        )
    )
    inlier_flags = []
    for rows in group_readings_by_series(sample_dir).values():
        finite = {
            row["seq"]: row["reading"]
            for row in rows
            if math.isfinite(row["reading"] or math.nan)
        }
        history, scored = (
            [value for seq, value in finite.items() if (seq in flags) == is_scored]
            for is_scored in (False, True)
        )
        if min(len(history), len(scored)) >= 20:
            (low, *_, high), (new_low, *_, new_high) = (
                statistics.quantiles(split, n=10) for split in (history, scored)
            )
            if max(abs(new_low - low), abs(new_high - high)) <= (high - low) / 2:
                inlier_flags += [
                    flags[seq]
                    for seq, value in finite.items()
                    if seq in flags and new_low <= value <= new_high
                ]
    assert (
        len(inlier_flags) > 0.2 * len(flags) and statistics.fmean(inlier_flags) < 0.01
    )


def test_new_sensor_falls_back_to_baseline_for_its_kind(spark, tmp_path):
    tables = generate_climate_readings(lambda step, noise: (0, 0))
    *_, normal_value, event_ms = tables["sensor_readings"][-2]
    new_readings = [
        ("temperature", normal_value),
        ("temperature", 90.0),
        ("unheard of", 1.0),
    ]
    tables["sensor_readings"] += [
        (2 * STEPS + n, "new", *reading, event_ms)
        for n, reading in enumerate(new_readings)
    ]
    scores_df = (
        sensor_anomaly_scores(spark, write_tables(tmp_path, tables))
        .where("sensor_id = 'new'")
        .orderBy("seq")
    )
    assert collect_tuples(scores_df.selectExpr("is_anomaly", "score IS NULL")) == [
        (False, False),
        (True, False),
        (False, True),
    ]


def test_forecast_beats_naive_baseline_for_shared_sensor_id(spark, tmp_path):
    rng = random.Random(0)
    values = [20.0 if rng.random() < 0.3 else rng.uniform(0, 1000) for _ in range(2000)]
    rows = [(seq, "shared", "k", value, 0) for seq, value in enumerate(values)]
    losses = mean_losses(
        next_reading_forecast(spark, write_tables(tmp_path, {"sensor_readings": rows}))
    ).first()
    assert losses.predicted_loss < 0.85 * losses.previous_loss


def test_forecast_has_no_leakage_from_current_or_future_readings(
    spark, tmp_path_factory
):
    def collect_forecasts(offset_fn):
        data_dir = write_tables(
            tmp_path_factory.mktemp("climate"), generate_climate_readings(offset_fn)
        )
        return sorted(
            collect_tuples(
                next_reading_forecast(spark, data_dir)
                .where("seq <= 1801")
                .select("seq", "predicted")
            )
        )

    assert collect_forecasts(lambda step, noise: (0, 0)) == collect_forecasts(
        lambda step, noise: (30 * (step >= 900),) * 2
    )


@pytest.mark.parametrize("sensors", [1, 6])
def test_fewer_distinct_profiles_than_clusters(spark, tmp_path, sensors):
    rows = [(seq, f"s{seq % sensors}", "k", 1.0, 0) for seq in range(30 * sensors)]
    clusters_df = sensor_behaviour_clusters(
        spark, write_tables(tmp_path, {"sensor_readings": rows})
    )
    assert (
        collect_tuples(clusters_df.drop("sensor_id"))
        == [("k", 0.0, 1.0, 0.0, 0)] * sensors
    )
