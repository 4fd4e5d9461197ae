"""Jump alerts: flag readings that differ too much from the previous reading of the same sensor and kind.

Readings have the columns ``sensor_id``, ``kind``, ``reading`` and ``event_ms``. A *series* is the readings of one
sensor and kind in arrival order (``seq`` by default); event time is not used for ordering. Every reading is used
as the previous value for the next one, even if it is null or triggers an alert.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystrand.functions.numbers import exceeds
from keystrand.functions.text import format_record
from keystrand.operators.scan import ScanFunction, lag, scan
from keystrand.operators.skew import Order, lookup_join

SERIES_KEY = ("sensor_id", "kind")
ARRIVAL_ORDER = ("seq",)

# The alert message, and the field-to-column mappings used to format reading and alert lines.
ALERT_MESSAGE = "Sensor offset alert!"
READING_FIELDS = {
    "id": "sensor_id",
    "kind": "kind",
    "value": "reading",
    "timestamp": "event_ms",
}
ALERT_FIELDS = {
    "id": "sensor_id",
    "value": "reading",
    "message": "message",
    "delta": "delta",
}


@dataclass(frozen=True)
class JumpRule:
    """Rule for detecting a jump between two readings.

    threshold: the unrounded absolute difference must be strictly greater than this value.
    zero_is_missing: treat a previous reading of zero as missing, so 0 followed by 50 does not trigger an alert.
    """

    threshold: float | Column = 1.0
    zero_is_missing: bool = True

    def fires(
        self, prev_col: str = "prev_reading", current_col: str = "reading"
    ) -> Column:
        """Return whether the difference between two columns is a jump. Never null: null and NaN give false."""
        is_jump = exceeds(step(prev_col, current_col), self.threshold)
        return is_jump & (F.col(prev_col) != 0) if self.zero_is_missing else is_jump


def step(prev_col: str = "prev_reading", current_col: str = "reading") -> Column:
    """Return the absolute difference between two readings."""
    return F.abs(F.col(prev_col) - F.col(current_col))


def with_previous_reading(
    readings: DataFrame,
    order: Order = ARRIVAL_ORDER,
    extra_scans: Mapping[str, ScanFunction] | None = None,
) -> DataFrame:
    """Add ``prev_reading``, the previous reading in the series, and any ``extra_scans`` columns in one pass."""
    return scan(
        readings,
        SERIES_KEY,
        order,
        {"prev_reading": lag(F.col("reading")), **(extra_scans or {})},
    )


def with_baseline(readings: DataFrame) -> DataFrame:
    """Compare each reading with its baseline, adding ``prev_seq``, ``prev_reading``, ``baseline`` and ``delta``.

    The baseline is the previous reading, or the current reading if the previous one is null or zero.
    """
    lag_scans = {"prev_seq": lag(F.col("seq")), "prev_reading": lag(F.col("reading"))}
    return (
        scan(readings, SERIES_KEY, ARRIVAL_ORDER, lag_scans)
        .withColumn("baseline", F.coalesce(F.nullifzero("prev_reading"), "reading"))
        .withColumn("delta", step("baseline"))
    )


def jump_alerts(
    readings: DataFrame, rule: JumpRule = JumpRule(), order: Order = ARRIVAL_ORDER
) -> DataFrame:
    """Return the readings that trigger an alert, with their ``delta`` and the alert ``message``."""
    alerts_df = with_previous_reading(readings, order).where(rule.fires())
    return alerts_df.select(
        *readings.columns, step().alias("delta"), F.lit(ALERT_MESSAGE).alias("message")
    )


def jump_alerts_by_kind(
    readings: DataFrame,
    thresholds: DataFrame,
    default_threshold: float = 1.0,
    zero_is_missing: bool = False,
) -> DataFrame:
    """Return the readings that trigger an alert using per-``kind`` thresholds, with ``delta`` and ``threshold``."""
    joined_df = lookup_join(
        with_previous_reading(readings),
        ["kind"],
        thresholds.select("kind", "threshold"),
        "seq",
    )
    threshold = F.coalesce(F.col("threshold"), F.lit(default_threshold)).cast("double")
    return joined_df.where(JumpRule(threshold, zero_is_missing).fires()).select(
        *readings.columns, step().alias("delta"), threshold.alias("threshold")
    )


def alerts_and_readings(
    readings: DataFrame, rule: JumpRule = JumpRule(), order: Order = ARRIVAL_ORDER
) -> DataFrame:
    """Return every reading (``emit_idx`` 1), directly preceded by its alert (``emit_idx`` 0) if it triggers one.

    ``message`` and ``delta`` are set only for alerts; ``kind`` and ``event_ms`` are set only for readings.
    """
    emit_idx = F.explode(F.when(rule.fires(), F.lit([0, 1])).otherwise(F.lit([1])))
    is_alert = F.col("emit_idx") == 0
    passthrough_cols = [
        name for name in readings.columns if name not in READING_FIELDS.values()
    ]
    return (
        with_previous_reading(readings, order)
        .withColumn("emit_idx", emit_idx)
        .select(
            *passthrough_cols,
            "emit_idx",
            "sensor_id",
            F.when(~is_alert, F.col("kind")).alias("kind"),
            "reading",
            F.when(~is_alert, F.col("event_ms")).alias("event_ms"),
            F.when(is_alert, ALERT_MESSAGE).alias("message"),
            F.when(is_alert, step()).alias("delta"),
        )
    )


def with_formatted_line(events: DataFrame) -> DataFrame:
    """Add ``line`` to the output of ``alerts_and_readings``, formatting each row as an alert or a reading."""
    alert_line = format_record(events.schema, ALERT_FIELDS)
    reading_line = format_record(events.schema, READING_FIELDS)
    return events.withColumn(
        "line", F.when(F.col("emit_idx") == 0, alert_line).otherwise(reading_line)
    )
