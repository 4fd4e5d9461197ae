"""Detect gaps in sensor readings (silences) and update them as late readings arrive."""

import itertools
import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystrand.functions.numbers import HOUR_MS, floor_to_period
from keystrand.operators.processor_runs import KEY
from keystrand.streaming.state import BUCKET, BucketState, Groups, apply_with_state

SILENCE_KEY = ("sensor_id", "from_ms")

_CHANGE_SCHEMA = (
    "sensor_id string, from_ms bigint, to_ms bigint, revision bigint, withdrawn boolean"
)

Span = tuple[int, int]


def silence_changes(
    readings_df: DataFrame, gap_threshold_ms: int = 6 * HOUR_MS
) -> DataFrame:
    """Return a changelog stream of silences: gaps in a sensor's event time between ``from_ms`` and ``to_ms``.

    A higher ``revision`` for the same sensor and ``from_ms`` replaces the earlier row, or retracts it if ``withdrawn``.
    State holds only the spans between a sensor's silences, and readings are aggregated into spans before the shuffle.
    Both grow with the sensor's event-time range, by at most one span per period, rather than with its row count.
    """

    def update_silences(bucket_state: BucketState, groups: Groups) -> Iterator[tuple]:
        for sensor_id, rows in groups:
            revision, saved_spans = (
                json.loads(state_json)
                if (state_json := bucket_state.get(sensor_id))
                else (0, [])
            )
            spans = _merge_spans(
                {
                    *map(tuple, saved_spans),
                    *((first, last) for *_, first, last in rows),
                },
                gap_threshold_ms,
            )
            bucket_state.put(sensor_id, json.dumps([revision + 1, spans]).encode())
            old_gaps, new_gaps = _find_gaps(saved_spans), _find_gaps(spans)
            yield from (
                (sensor_id, start, end, revision, False)
                for start, end in new_gaps.items()
                if old_gaps.get(start) != end
            )
            yield from (
                (sensor_id, start, end, revision, True)
                for start, end in old_gaps.items()
                if start not in new_gaps
            )

    valid_df = readings_df.where(
        F.col("sensor_id").isNotNull() & F.col("event_ms").isNotNull()
    )
    spans_df = valid_df.select(
        "sensor_id",
        floor_to_period(F.col("event_ms"), gap_threshold_ms),
        "event_ms",
        "event_ms",
    )
    return apply_with_state(
        spans_df.toDF(KEY, "period", "first", "last"),
        (),
        update_silences,
        _CHANGE_SCHEMA,
        _spans_per_period,
    )


def _spans_per_period(block: pa.Table) -> pa.Table:
    """Aggregate to the first and last reading per sensor and period. This is safe as silences exceed one period."""
    spans = block.group_by([BUCKET, KEY, "period"], use_threads=False).aggregate(
        [("first", "min"), ("last", "max")]
    )
    return spans.select(
        [KEY, "period", "first_min", "last_max", BUCKET]
    ).rename_columns(block.column_names)


def _merge_spans(spans: Iterable[Span], gap_threshold_ms: int) -> list[Span]:
    merged: list[Span] = []
    for first, last in sorted(spans):
        if merged and first - merged[-1][1] <= gap_threshold_ms:
            merged[-1] = merged[-1][0], max(merged[-1][1], last)
        else:
            merged.append((first, last))
    return merged


def _find_gaps(spans: list[Span]) -> dict[int, int]:
    return {
        prev_span[1]: next_span[0] for prev_span, next_span in itertools.pairwise(spans)
    }
