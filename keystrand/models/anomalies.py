"""Anomaly scoring against a per-series baseline, to detect gradual drift that jump alerts miss.

The baseline is a level plus a daily sinusoid, fitted to the history by least squares. Outliers are excluded, as are
consecutive duplicates, which carry no information about variation. The residual is then regressed on that of
the sensor's *peer*: its latest reading of another kind. The score is the remaining error in standard deviations.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystrand.functions.numbers import DAY_MS, is_finite
from keystrand.operators.alerts import ARRIVAL_ORDER, SERIES_KEY
from keystrand.operators.scan import last_non_null_before, lag, scan, sum_over_key
from keystrand.operators.skew import lookup_join
from keystrand.workspace import materialize

_CYCLE_COLUMNS = ("level", "sine", "cosine", "spread")
# Readings more than this many standard deviations from the series median are excluded from the fit.
_OUTLIER_THRESHOLD = 5.0
# Deviations are limited to this many standard deviations, so that an anomalous peer has little influence.
_CLIP_THRESHOLD = 3.0


def fit_cycles(history: DataFrame, min_readings: int = 20) -> DataFrame:
    """Fit ``level``, daily ``sine`` and ``cosine`` coefficients and residual ``spread`` per series with enough history.

    A series that was stuck, or observed at only one time of day, falls back to the typical variation for its kind.
    """
    reading = F.col("reading")
    deciles = F.col("deciles")
    valid_readings = history.where(is_finite(reading) & F.col("event_ms").isNotNull())
    lagged = scan(
        valid_readings,
        SERIES_KEY,
        ARRIVAL_ORDER,
        {"before": lag(reading), "readings": sum_over_key(F.lit(1))},
    )
    changed_readings = lagged.where(
        (F.col("readings") >= min_readings) & ~reading.eqNullSafe(F.col("before"))
    )
    changed_readings = materialize(changed_readings, "moving-readings")
    # For a normal distribution, the 10th and 90th percentiles are 2.56 standard deviations apart.
    scales = changed_readings.groupBy(*SERIES_KEY).agg(
        F.percentile_approx(reading, [0.1, 0.5, 0.9], 200).alias("deciles")
    )
    scales = materialize(
        scales.withColumn("scale", (deciles[2] - deciles[0]) / 2.56), "scales"
    )
    median_scale = F.zeroifnull(F.percentile_approx(F.nullifzero("scale"), 0.5, 200))
    kind_scales = scales.groupBy("kind").agg(median_scale.alias("usual"))
    inliers = lookup_join(
        changed_readings,
        SERIES_KEY,
        lookup_join(scales, ["kind"], kind_scales, "sensor_id"),
        "seq",
    ).where(
        F.abs(reading - deciles[1]) <= _OUTLIER_THRESHOLD * F.greatest("scale", "usual")
    )
    sin, cos = _daily_fourier_terms()
    # The ridge penalty keeps the daily cycle from overfitting a short history, and decays as the history grows.
    ridge = 1 / F.count("*")
    ss = F.var_pop(sin) + ridge
    cc = F.var_pop(cos) + ridge
    sc = F.covar_pop(sin, cos)
    sy = F.covar_pop(sin, reading)
    cy = F.covar_pop(cos, reading)
    sin_coef = (sy * cc - cy * sc) / (ss * cc - sc * sc)
    cos_coef = (cy * ss - sy * sc) / (ss * cc - sc * sc)
    residual_var = (
        F.var_pop(reading)
        - sin_coef * sy
        - cos_coef * cy
        - ridge * (sin_coef * sin_coef + cos_coef * cos_coef)
    )
    # A kind with zero variance still needs a nonzero scale to score its first change.
    min_spread = F.greatest(F.abs(F.avg(reading)) * 1e-4, F.lit(1e-9))
    # The mean resultant length of the times of day is 1 if they are identical, and 0 if they cover the day evenly.
    coverage_penalty = F.hypot(F.avg(sin), F.avg(cos)) * F.max("usual")
    spread = F.hypot(F.sqrt(F.greatest(residual_var, F.lit(0.0))), coverage_penalty)
    return (
        inliers.groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("readings"),
            (F.avg(reading) - sin_coef * F.avg(sin) - cos_coef * F.avg(cos)).alias(
                "level"
            ),
            sin_coef.alias("sine"),
            cos_coef.alias("cosine"),
            F.greatest(spread, min_spread).alias("spread"),
        )
        .where(is_finite(F.col("spread")))
    )


def pool_cycles(cycles: DataFrame) -> DataFrame:
    """Build a ``pooled`` cycle per kind for series without history. Its spread includes between-series variation."""
    level, sin_coef, cos_coef, spread = (
        F.percentile_approx(name, 0.5, 200) for name in _CYCLE_COLUMNS
    )
    # For a normal distribution, these two quantiles lie one standard deviation from the median.
    between_series_std = (
        F.percentile_approx("level", 0.84, 200)
        - F.percentile_approx("level", 0.16, 200)
    ) / 2
    fields = level, sin_coef, cos_coef, F.hypot(spread, between_series_std)
    return cycles.groupBy("kind").agg(
        F.struct(*[v.alias(name) for v, name in zip(fields, _CYCLE_COLUMNS)]).alias(
            "pooled"
        )
    )


def with_deviations(
    readings: DataFrame, cycles: DataFrame, pooled: DataFrame
) -> DataFrame:
    """Add each reading's baseline (``normal``), its z-score (``deviation``), and its peer's kind and deviation."""
    sin, cos = _daily_fourier_terms()
    level, sin_coef, cos_coef, spread = (
        F.coalesce(name, f"pooled.{name}") for name in _CYCLE_COLUMNS
    )
    baseline = level + F.coalesce(sin_coef * sin + cos_coef * cos, F.lit(0.0))
    deviation = F.when(
        is_finite(F.col("reading")), (F.col("reading") - baseline) / spread
    )
    deviations_df = lookup_join(
        lookup_join(readings, SERIES_KEY, cycles, "seq"), ["kind"], pooled, "seq"
    ).select(
        *readings.columns,
        spread.alias("spread"),
        baseline.alias("normal"),
        deviation.alias("deviation"),
    )
    adjacent_peer = F.when(
        ~F.col("before.kind").eqNullSafe(F.col("kind")), F.col("before")
    )
    peer = F.coalesce(adjacent_peer, "earlier_peer")
    return scan(
        materialize(deviations_df, "rated-readings"),
        ["sensor_id"],
        ARRIVAL_ORDER,
        {"before": lag(F.struct("kind", "deviation"))},
        {"earlier_peer": last_non_null_before(adjacent_peer)},
    ).select(
        *deviations_df.columns,
        peer["kind"].alias("peer_kind"),
        peer["deviation"].alias("peer_deviation"),
    )


def fit_couplings(history: DataFrame, prior_readings: int = 20) -> DataFrame:
    """Regress deviation on peer deviation per series and peer kind, returning ``coupling`` and the residual spread ratio.

    Both are shrunk towards no correlation by ``prior_readings`` pseudo-observations, to avoid overfitting small samples.
    """
    target = F.col("deviation")
    peer = F.col("peer_deviation")
    coupling = F.sum(target * peer) / (F.sum(peer * peer) + prior_readings)
    residual_ss = (
        F.sum(target * target)
        - 2 * coupling * F.sum(target * peer)
        + coupling * coupling * F.sum(peer * peer)
    )
    spread_ratio = F.sqrt(
        (residual_ss + prior_readings) / (F.sum(target * target) + prior_readings)
    )
    return (
        history.where(
            (F.abs(target) <= _CLIP_THRESHOLD) & (F.abs(peer) <= _CLIP_THRESHOLD)
        )
        .groupBy(*SERIES_KEY, "peer_kind")
        .agg(coupling.alias("coupling"), spread_ratio.alias("spread_left"))
    )


def score(
    deviations_df: DataFrame, couplings: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Compute ``expected``, ``score`` and ``is_anomaly`` for the output of ``with_deviations``.

    The score is null for non-finite readings and for kinds with no history.
    """
    clipped_peer = F.greatest(
        F.least(F.coalesce("peer_deviation", F.lit(0.0)), F.lit(_CLIP_THRESHOLD)),
        F.lit(-_CLIP_THRESHOLD),
    )
    explained = F.coalesce("coupling", F.lit(0.0)) * clipped_peer
    anomaly_score = F.abs(F.col("deviation") - explained) / F.coalesce(
        "spread_left", F.lit(1.0)
    )
    return lookup_join(
        deviations_df, [*SERIES_KEY, "peer_kind"], couplings, "seq"
    ).select(
        "seq",
        *SERIES_KEY,
        "reading",
        (F.col("normal") + explained * F.col("spread")).alias("expected"),
        anomaly_score.alias("score"),
        F.coalesce(anomaly_score > threshold, F.lit(False)).alias("is_anomaly"),
    )


def _daily_fourier_terms() -> tuple[Column, Column]:
    angle = F.pmod(F.col("event_ms"), F.lit(DAY_MS)) * (2 * math.pi / DAY_MS)
    return F.sin(angle), F.cos(angle)
