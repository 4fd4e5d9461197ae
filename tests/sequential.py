"""Sequential pure-Python reference implementations used to verify the Spark jobs."""

import json
from collections.abc import Iterable, Iterator

from tests.support import read_table_rows

INVALID_JSON = object()


def parse_json(text: str | bytes) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            text.decode() if isinstance(text, bytes) else text,
            parse_constant=reject_constant,
        )
    except ValueError:
        return INVALID_JSON


def coerce_reading(element: dict) -> dict:
    def get_typed_field(name: str, *allowed_types: type) -> object:
        return element.get(name) if type(element.get(name)) in allowed_types else None

    value = get_typed_field("value", int, float)
    timestamp = get_typed_field("timestamp", int)
    return {
        "id": get_typed_field("id", str),
        "kind": get_typed_field("kind", str),
        "value": None if value is None else float(value),
        "timestamp": (
            timestamp
            if timestamp is not None and -(2**63) <= timestamp < 2**63
            else None
        ),
    }


def iter_file_readings(data_dir: str) -> Iterator[tuple[tuple, dict]]:
    for file in sorted(
        read_table_rows(data_dir, "sensor_files"), key=lambda file: file["file_id"]
    ):
        elements = parse_json(file["body"])
        for pos, element in enumerate(elements if isinstance(elements, list) else []):
            if isinstance(element, dict):
                yield (file["file_id"], pos), coerce_reading(element)


def parse_shard_payloads(data_dir: str) -> list[dict]:
    records = read_table_rows(data_dir, "shard_records")
    records.sort(
        key=lambda record: (int(record["sequence_number"]), record["shard_id"])
    )
    return [
        element
        for record in records
        if isinstance(element := parse_json(record["payload"]), dict)
    ]


def iter_expected_alerts(readings: Iterable[tuple[tuple, dict]]) -> Iterator[tuple]:
    last_values = {}
    for order_key, reading in readings:
        series_key = (reading["id"], reading["kind"])
        value = reading["value"]
        previous_value, last_values[series_key] = last_values.get(series_key), value
        if (
            previous_value
            and value is not None
            and (delta := abs(previous_value - value)) > 1
        ):
            yield *order_key, 0, f"id={reading['id']}|value={value}|message=Sensor offset alert!|delta={delta}"
        yield *order_key, 1, "id={id}|kind={kind}|value={value}|timestamp={timestamp}".format(
            **reading
        )


def group_readings_by_series(data_dir: str) -> dict[tuple, list[dict]]:
    readings_by_series = {}
    for row in sorted(
        read_table_rows(data_dir, "sensor_readings"), key=lambda row: row["seq"]
    ):
        readings_by_series.setdefault((row["sensor_id"], row["kind"]), []).append(row)
    return readings_by_series
