"""One-step-ahead forecasting of a series' readings.

The naive forecast, the previous reading, is sensitive to noise and especially to spikes. The model shrinks it
towards the median of the last five readings, scaling the difference by ``weight``. If the absolute difference exceeds
``gate``, it uses the median of the last three instead, which ignores a spike but adapts quickly to a level shift.
Training runs a grid search for the gate and weight with the lowest loss for each kind.

When recent readings are *erratic*, for example because several devices share an id, they may have no predictive value.
The forecast is then the kind's mode (``typical``), if that was historically correct more often than the naive forecast.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystrand.functions.numbers import is_finite
from keystrand.operators.alerts import ARRIVAL_ORDER, SERIES_KEY
from keystrand.operators.scan import lag_array, scan
from keystrand.operators.skew import lookup_join, null_safe_join

LOSS_CAP = 5.0
# Candidate (gate, weight) pairs. The first is effectively the naive forecast.
PARAM_GRID = tuple(
    itertools.product((1e9, 8.0, 4.0, 2.0, 1.0, 0.5), (1.0, 0.75, 0.5, 0.25))
)


def build_examples(readings: DataFrame) -> DataFrame:
    """Build lag features for each finite reading with a predecessor, using only earlier readings to avoid leakage."""
    lags = F.col("earlier")
    padded_lags = F.array(*[F.coalesce(lags[i], lags[0]) for i in range(5)])
    sorted_lags = F.sort_array(padded_lags)
    return (
        scan(
            readings.where(is_finite(F.col("reading"))),
            SERIES_KEY,
            ARRIVAL_ORDER,
            {"earlier": lag_array(F.col("reading"), 5)},
        )
        .where(lags[0].isNotNull())
        .select(
            "seq",
            "kind",
            "reading",
            lags[0].alias("previous"),
            F.sort_array(F.slice(padded_lags, 1, 3))[1].alias("median3"),
            sorted_lags[2].alias("median5"),
            (sorted_lags[3] - sorted_lags[1] > 2 * LOSS_CAP).alias("is_erratic"),
        )
    )


def train(history: DataFrame, min_examples: int = 200) -> DataFrame:
    """Fit ``gate``, ``weight`` and ``typical`` for each kind with enough examples, plus a global ``is_fallback`` row."""
    candidates = [
        F.struct(
            F.avg(_capped_absolute_error(_forecast(F.lit(gate), F.lit(weight)))).alias(
                "loss"
            ),
            F.lit(grid_index).alias("tie_break"),
            F.lit(gate).alias("gate"),
            F.lit(weight).alias("weight"),
        )
        for grid_index, (gate, weight) in enumerate(PARAM_GRID)
    ]
    best_params = (
        history.rollup("kind")
        .agg(
            (F.grouping("kind") == 1).alias("is_fallback"),
            F.count("*").alias("examples"),
            F.least(*candidates).alias("best"),
        )
        .where(F.col("is_fallback") | (F.col("examples") >= min_examples))
        .select(
            "kind", "is_fallback", "examples", "best.gate", "best.weight", "best.loss"
        )
    )
    return null_safe_join(
        best_params, ["kind"], _fit_typical_values(history, min_examples)
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``seq``, ``reading``, ``previous`` and ``predicted`` for the output of ``build_examples``."""
    fallback_gate, fallback_weight = (
        model.where("is_fallback").select("gate", "weight").first() or PARAM_GRID[0]
    )
    params_by_kind = model.where(~F.col("is_fallback")).select(
        "kind", "gate", "weight", "typical"
    )
    smoothed = _forecast(
        F.coalesce("gate", F.lit(fallback_gate)),
        F.coalesce("weight", F.lit(fallback_weight)),
    )
    predicted = F.coalesce(F.when(F.col("is_erratic"), F.col("typical")), smoothed)
    joined = lookup_join(examples, ["kind"], params_by_kind, spread_by="seq")
    return joined.select("seq", "reading", "previous", predicted.alias("predicted"))


def mean_losses(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean capped absolute error of ``previous`` and of ``predicted``."""
    return forecasts.agg(
        F.count("*").alias("forecasts"),
        F.avg(_capped_absolute_error(F.col("previous"))).alias("previous_loss"),
        F.avg(_capped_absolute_error(F.col("predicted"))).alias("predicted_loss"),
    )


def _fit_typical_values(history: DataFrame, min_examples: int) -> DataFrame:
    """Return the mode of each kind's erratic readings, rounded to integers, where it beats the naive forecast."""
    hits = F.count("*")
    previous_hits = F.count_if(_capped_absolute_error(F.col("previous")) <= 0.5)
    return (
        history.where("is_erratic")
        .groupBy("kind", F.rint("reading").alias("typical"))
        .agg(hits.alias("hits"), previous_hits.alias("previous_hits"))
        .groupBy("kind")
        .agg(
            F.max_by("typical", F.struct("hits", "typical")).alias("typical"),
            (
                (F.sum("hits") >= min_examples)
                & (F.max("hits") > F.sum("previous_hits"))
            ).alias("is_better"),
        )
        .where("is_better")
        .drop("is_better")
    )


def _forecast(gate: Column, weight: Column) -> Column:
    deviation = F.col("previous") - F.col("median5")
    return F.when(
        F.abs(deviation) <= gate, F.col("median5") + weight * deviation
    ).otherwise(F.col("median3"))


def _capped_absolute_error(forecast: Column) -> Column:
    return F.least(F.abs(forecast - F.col("reading")), F.lit(LOSS_CAP))
