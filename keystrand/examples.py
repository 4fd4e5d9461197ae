"""Example user-defined record functions and processors for each of the library's extension points."""

import math
from collections.abc import Callable, Iterator

from keystrand.operators.processors import KeyedProcessor, KeyedState, LookupProcessor

CONVERTED_SCHEMA = "seq bigint, sensor_id string, converted double, unit string"
FINDING_SCHEMA = "seq bigint, finding string"


def convert_units(record: dict) -> tuple:
    """Convert temperatures from Celsius to Fahrenheit and pressures from hPa to kPa; leave other kinds unchanged."""
    value, unit = record["reading"], None
    if record["kind"] == "temperature":
        value = None if value is None else value * 1.8 + 32
        unit = "degF"
    elif record["kind"] == "pressure":
        value = None if value is None else value / 10
        unit = "kPa"
    return record["seq"], record["sensor_id"], value, unit


def find_faults(record: dict) -> Iterator[tuple]:
    """Yield one finding for each missing or invalid field of a reading."""
    seq = record["seq"]
    if not record["sensor_id"]:
        yield seq, "no_sensor"
    if not record["kind"]:
        yield seq, "no_kind"
    if record["reading"] is None:
        yield seq, "no_value"
    elif not math.isfinite(record["reading"]):
        yield seq, "not_finite"
    if record["event_ms"] is None:
        yield seq, "no_time"


class DriftDetector(KeyedProcessor):
    """Emits a row when cumulative drift from the baseline (``anchor``) exceeds ``tolerance``, then rebaselines."""

    result = "seq bigint, sensor_id string, kind string, reading double, anchor double, anchor_seq bigint"

    def __init__(self, tolerance: float = 1.0):
        self._tolerance = tolerance

    def setup(self, state: KeyedState) -> None:
        self._anchor = state.value("anchor", "struct<reading: double, seq: bigint>")

    def process(self, record: dict) -> Iterator[tuple]:
        reading = record["reading"]
        baseline = self._anchor.get()
        if reading is None or not math.isfinite(reading):
            return
        if baseline is None or abs(reading - baseline[0]) > self._tolerance:
            self._anchor.set((reading, record["seq"]))
            if baseline is not None:
                yield record["seq"], record["sensor_id"], record[
                    "kind"
                ], reading, *baseline


class LatestReadingTracker(LookupProcessor):
    """Tracks a sensor's latest finite reading per kind in map state and emits a summary after each record."""

    result = (
        "seq bigint, sensor_id string, n_kinds int, temperature double, humidity double"
    )

    def setup(self, state: KeyedState) -> None:
        self._latest = state.map("latest", "string", "double")

    def store(self, record: dict) -> None:
        kind, reading = record["kind"], record["reading"]
        if kind is not None and reading is not None and math.isfinite(reading):
            self._latest[kind] = reading

    def process(self, record: dict) -> Iterator[tuple]:
        self.store(record)
        latest = self._latest
        yield record["seq"], record["sensor_id"], len(latest), latest.get(
            "temperature"
        ), latest.get("humidity")


class CountAndExtremeTracker(KeyedProcessor):
    """Counts a sensor's finite readings per kind and stores the ``reduce_fn`` extreme in the map state ``name``."""

    def __init__(self, name: str, reduce_fn: Callable[[float, float], float]):
        self._name, self._pick = name, reduce_fn
        self.result = f"seq bigint, sensor_id string, kind string, n_readings bigint, {name} double"

    def setup(self, state: KeyedState) -> None:
        self._counts = state.map("n_readings", "string", "bigint")
        self._extremes = state.map(self._name, "string", "double")

    def process(self, record: dict) -> Iterator[tuple]:
        kind, reading = record["kind"], record["reading"]
        if kind is not None and reading is not None and math.isfinite(reading):
            self._counts[kind] = self._counts.get(kind, 0) + 1
            # Adding zero normalizes -0.0 to 0.0.
            self._extremes[kind] = (
                self._pick(self._extremes.get(kind, reading), reading) + 0.0
            )
            yield record["seq"], record["sensor_id"], kind, self._counts[
                kind
            ], self._extremes[kind]
