"""Queries that learn thresholds, forecasts and baseline behaviour from historical readings.

Queries that train and then apply a model use the first half of the ``seq`` range as the training period.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.models import anomalies, behaviour, forecast
from keystrand.operators import thresholds
from keystrand.operators.keyed import midpoint
from keystrand.plans.common import stored
from keystrand.sources.tables import load
from keystrand.workspace import materialize

log = logging.getLogger(__name__)


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and alerting sensors per kind for each candidate threshold."""
    return thresholds.sweep_thresholds(
        load(spark, data_dir, "sensor_readings"), [0.5, 1, 2, 5, 10]
    )


def delta_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 deltas between consecutive readings per kind."""
    return thresholds.step_quantiles(
        load(spark, data_dir, "sensor_readings"), [50, 90, 99]
    )


def learned_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and save a threshold per series, with holdout alert counts for the learned and default thresholds."""
    readings = load(spark, data_dir, "sensor_readings")
    return stored(
        thresholds.learn_thresholds(readings, midpoint(readings, "seq")), "thresholds"
    )


def next_reading_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each reading after the training period, and save the model and its loss metrics."""
    readings = load(spark, data_dir, "sensor_readings")
    is_history = F.col("seq") <= midpoint(readings, "seq")
    examples = materialize(forecast.build_examples(readings), "forecast-examples")
    model = stored(forecast.train(examples.where(is_history)), "forecast-model")
    forecasts = forecast.predict(examples.where(~is_history), model)
    log.info(
        "mean losses: %s",
        stored(forecast.mean_losses(forecasts), "forecast-losses").first().asDict(),
    )
    return forecasts


def sensor_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each series to one of four behaviour clusters and save the centroids."""
    profiles = materialize(
        behaviour.build_profiles(load(spark, data_dir, "sensor_readings")), "profiles"
    )
    centroids = behaviour.fit_centroids(profiles)
    stored(behaviour.centroids_to_df(spark, centroids), "cluster-centres")
    return behaviour.assign_clusters(profiles, centroids)


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading after the training period by its deviation from the series baseline, and save the model."""
    readings = load(spark, data_dir, "sensor_readings")
    is_history = F.col("seq") <= midpoint(readings, "seq")
    cycles = stored(anomalies.fit_cycles(readings.where(is_history)), "daily-cycles")
    pooled_cycles = stored(anomalies.pool_cycles(cycles), "pooled-cycles")
    deviations = materialize(
        anomalies.with_deviations(readings, cycles, pooled_cycles), "deviations"
    )
    couplings = stored(
        anomalies.fit_couplings(deviations.where(is_history)), "kind-couplings"
    )
    return anomalies.score(deviations.where(~is_history), couplings)
