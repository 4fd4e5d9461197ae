"""Check queries with no SQL equivalent against brute-force Python implementations or their guaranteed bounds."""

import itertools
import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from keystrand.functions.numbers import DAY_MS
from keystrand.jobs.alerts import run_file_alerts
from keystrand.plans import alerts, learning, recovery, sensors, shards, user_code
from keystrand.plans.common import create_table
from keystrand.sources.tables import load
from keystrand.sources.uploads import UploadFolder, UploadTable
from tests.sequential import (
    INVALID_JSON,
    iter_expected_alerts,
    iter_file_readings,
    parse_json,
    group_readings_by_series,
    parse_shard_payloads,
    coerce_reading,
)
from tests.support import assert_rows, read_table_rows, collect_tuples


def is_finite(value):
    return value is not None and math.isfinite(value)


def get_history_cutoff(data_dir):
    seqs = [row["seq"] for row in read_table_rows(data_dir, "sensor_readings")] or [0]
    return (min(seqs) + max(seqs)) // 2


@pytest.mark.parametrize(
    "query", [alerts.sensor_alert_job, alerts.sensor_file_alert_stream]
)
def test_file_alert_lines(spark, data_dir, query):
    assert_rows(
        query(spark, data_dir), iter_expected_alerts(iter_file_readings(data_dir))
    )


def test_upload_folder_and_upload_table_produce_same_output(
    spark, odd_dir, tiny_slices, tmp_path
):
    for index, file in enumerate(
        sorted(
            read_table_rows(odd_dir, "sensor_files"), key=lambda file: file["file_id"]
        )
    ):
        (tmp_path / f"{index:03}.json").write_bytes(file["body"].encode())
    sink, folder_quarantine, table_quarantine = (
        create_table(spark, name) for name in ("lines", "quarantine", "quarantine")
    )
    run_file_alerts(UploadFolder(spark, str(tmp_path)), sink, folder_quarantine)
    run_file_alerts(
        UploadTable(load(spark, odd_dir, "sensor_files")),
        create_table(spark, "lines"),
        table_quarantine,
    )
    assert [row[2:] for row in sorted(collect_tuples(folder_quarantine.read()))] == [
        row[2:] for row in sorted(collect_tuples(table_quarantine.read()))
    ]
    assert [row[1:] for row in sorted(collect_tuples(sink.read()))] == [
        row[1:] for row in iter_expected_alerts(iter_file_readings(odd_dir))
    ]


def test_loaded_files(spark, data_dir):
    expected = [
        (*position, seq, *reading.values())
        for seq, (position, reading) in enumerate(iter_file_readings(data_dir))
    ]
    assert_rows(sensors.sensor_files_load(spark, data_dir), expected)


def test_file_validation(spark, data_dir):
    expected, first_id_by_body = [], {}
    for file in sorted(
        read_table_rows(data_dir, "sensor_files"), key=lambda file: file["file_id"]
    ):
        body, parsed = file["body"], parse_json(file["body"])
        if isinstance(parsed, list):
            objects = [element for element in parsed if isinstance(element, dict)]
            invalid_count = sum(
                None in coerce_reading(element).values() for element in objects
            )
            summary = "array", len(parsed), len(parsed) - len(objects), invalid_count
        else:
            status = (
                "empty"
                if not body.strip(" \t\r\n")
                else "malformed" if parsed is INVALID_JSON else "not_array"
            )
            summary = status, None, None, None
        expected.append((file["file_id"], *summary, first_id_by_body.get(body)))
        first_id_by_body.setdefault(body, file["file_id"])
    assert_rows(sensors.sensor_files_validation(spark, data_dir), expected)


def test_alert_lines_from_shards(spark, data_dir):
    lines = iter_expected_alerts(
        ((), coerce_reading(element)) for element in parse_shard_payloads(data_dir)
    )
    expected = [("output_topic", line) for emit_idx, line in lines if emit_idx == 0]
    assert_rows(shards.shard_alerts_to_topic(spark, data_dir), expected)


def test_last_write_wins_in_item_table(spark, data_dir):
    stored_rows = read_table_rows(data_dir, "stored_readings")
    items = {
        (row["sensor_id"], row["ts_key"]): (row["kind"], row["reading"])
        for row in stored_rows
    }
    for element in parse_shard_payloads(data_dir):
        reading = coerce_reading(element)
        timestamp = element.get("timestamp")
        if reading["id"] and type(timestamp) in (int, str) and timestamp != "":
            items[reading["id"], str(timestamp)] = reading["kind"], reading["value"]
    assert_rows(
        shards.shard_to_item_table_job(spark, data_dir),
        [key + item for key, item in items.items()],
    )


def test_shard_relay_delivers_every_payload_once(spark, data_dir):
    delivered = collect_tuples(shards.shard_relay_job(spark, data_dir))
    sent = read_table_rows(data_dir, "shard_records")
    assert Counter(payload for *_, payload in delivered) == Counter(
        record["payload"] for record in sent
    )
    assert all(
        stream == "output_stream" and key.startswith("writer-")
        for stream, key, _ in delivered
    )


def test_throttling_causes_no_data_loss_or_duplicates(spark, data_dir):
    accepted = collect_tuples(shards.shard_put_with_retries(spark, data_dir))
    sent = [
        row["row_data"]
        for row in read_table_rows(data_dir, "source_rows")
        if row["row_data"] is not None
    ]
    assert Counter(text for _, text in accepted) == Counter(sent)
    assert all(key for key, _ in accepted)


def test_relay_redelivers_only_one_batch_after_crash(spark, data_dir):
    counts = collect_tuples(recovery.topic_relay_crash_recovery(spark, data_dir))
    records = [
        record
        for record in read_table_rows(data_dir, "topic_records")
        if record["topic"] == "input_topic"
    ]
    payload_counts = Counter(
        record["payload"] for record in records if record["payload"] is not None
    )
    assert {payload: sent for payload, sent, _ in counts} == payload_counts
    assert all(sent <= delivered <= 2 * sent for _, sent, delivered in counts)
    if payload_counts:
        assert (
            0
            < sum(delivered - sent for _, sent, delivered in counts)
            < 0.6 * payload_counts.total()
        )


def test_backlog_is_fully_drained_in_lineage_order_within_batch_limit(spark, data_dir):
    actual = collect_tuples(shards.shard_backlog_drain_job(spark, data_dir))
    records = read_table_rows(data_dir, "shard_records")
    assert_rows(
        [row[:3] for row in actual],
        [(r["shard_id"], r["sequence_number"], r["payload"]) for r in records],
    )
    batch_sizes = Counter(row[3] for row in actual)
    batches_by_shard = defaultdict(list)
    assert sorted(batch_sizes) == list(range(len(batch_sizes))) and max(
        batch_sizes.values(), default=0
    ) <= math.ceil(len(records) / 10)
    for shard_id, _, _, batch_id in sorted(actual, key=lambda row: int(row[1])):
        batches_by_shard[shard_id].append(batch_id)
    parents = {
        shard_id: parent_ids
        for shard_id, *parent_ids, _, _ in map(
            dict.values, read_table_rows(data_dir, "stream_shards")
        )
    }

    def get_ancestors(shard_id):
        return {
            ancestor
            for p in parents.get(shard_id, ())
            if p in parents
            for ancestor in (p, *get_ancestors(p))
        }

    for shard_id, batch_ids in batches_by_shard.items():
        assert batch_ids == sorted(batch_ids)
        assert all(
            ancestor_batch < batch_ids[0]
            for ancestor in get_ancestors(shard_id)
            for ancestor_batch in batches_by_shard.get(ancestor, ())
        )


def test_drift_alerts(spark, data_dir):
    expected = []
    for key, rows in group_readings_by_series(data_dir).items():
        baseline = None
        for row in (row for row in rows if is_finite(row["reading"])):
            if baseline is None:
                baseline = row
            elif abs(row["reading"] - baseline["reading"]) > 1:
                expected.append(
                    (
                        row["seq"],
                        *key,
                        row["reading"],
                        baseline["reading"],
                        baseline["seq"],
                    )
                )
                baseline = row
    assert_rows(user_code.user_keyed_drift_alerts(spark, data_dir), expected)


def test_delta_quantiles_are_within_rank_error_bounds(spark, data_dir):
    deltas = defaultdict(list)
    for (_, kind), rows in group_readings_by_series(data_dir).items():
        for previous, current in itertools.pairwise(row["reading"] for row in rows):
            if previous and current is not None and math.isfinite(current - previous):
                deltas[kind].append(abs(current - previous))
    actual = collect_tuples(learning.delta_quantiles_approx(spark, data_dir))
    assert_rows(
        [row[:3] for row in actual],
        [(kind, p, len(deltas[kind])) for kind in deltas for p in (50, 90, 99)],
    )
    for kind, percentile, n, estimate in actual:
        min_rank = math.floor(n * (percentile - 0.1) / 100)
        max_rank = math.ceil(n * (percentile + 0.1) / 100 + 1)
        sorted_deltas = sorted(deltas[kind])
        assert (
            sorted_deltas[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_deltas[min(max_rank, n) - 1]
        )


def test_state_growth_estimates_are_close_to_exact_counts(spark, data_dir):
    keys_by_day = defaultdict(list)
    for row in read_table_rows(data_dir, "sensor_readings"):
        if row["event_ms"] is not None:
            keys_by_day[row["event_ms"] // DAY_MS * DAY_MS].append(
                (row["sensor_id"], row["kind"])
            )
    actual = sorted(collect_tuples(sensors.state_growth_approx(spark, data_dir)))
    seen_keys = set()
    assert [row[:2] for row in actual] == [
        (day, len(keys_by_day[day])) for day in sorted(keys_by_day)
    ]
    for day, _, active_series, known_series in actual:
        seen_keys.update(keys_by_day[day])
        for estimate, exact_count in (active_series, len(set(keys_by_day[day]))), (
            known_series,
            len(seen_keys),
        ):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_hot_keys_are_detected_with_counts_within_tolerance(spark, data_dir):
    actual = collect_tuples(sensors.hot_keys_approx(spark, data_dir))
    for table, column in sensors.TABLE_KEYS.items():
        counts = Counter(row[column] for row in read_table_rows(data_dir, table))
        total = counts.total()
        estimates = {
            key: estimate
            for source, key, estimate, row_count in actual
            if source == table and row_count == total
        }
        assert {
            key for key, count in counts.items() if count >= 0.02 * total
        } <= estimates.keys()
        for key, estimate in estimates.items():
            assert (
                counts[key] >= 0.01 * total
                and abs(estimate - counts[key]) <= 0.005 * total
            )


def test_forecast_covers_every_held_out_reading(spark, data_dir):
    cutoff = get_history_cutoff(data_dir)
    expected = []
    for rows in group_readings_by_series(data_dir).values():
        pairs = itertools.pairwise(row for row in rows if is_finite(row["reading"]))
        expected += [
            (row["seq"], row["reading"], previous["reading"])
            for previous, row in pairs
            if row["seq"] > cutoff
        ]
    actual = collect_tuples(learning.next_reading_forecast(spark, data_dir))
    assert_rows([row[:3] for row in actual], expected)
    assert all(is_finite(predicted) for *_, predicted in actual)


def test_forecast_beats_naive_baseline_on_held_out_rows(spark, sample_dir):
    forecasts = collect_tuples(learning.next_reading_forecast(spark, sample_dir))
    naive_loss = statistics.fmean(
        min(abs(reading - previous), 5) for _, reading, previous, _ in forecasts
    )
    model_loss = statistics.fmean(
        min(abs(reading - predicted), 5) for _, reading, _, predicted in forecasts
    )
    assert model_loss <= 0.95 * naive_loss


def test_clusters_explain_most_of_the_variance(spark, data_dir):
    expected = []
    for key, rows in group_readings_by_series(data_dir).items():
        finite_readings = [row["reading"] for row in rows if is_finite(row["reading"])]
        deltas = [
            abs(current - previous)
            for previous, current in itertools.pairwise(finite_readings)
        ]
        if len(deltas) >= 20:
            jump_count = sum(delta > 1 for delta in deltas)
            missing_count = len(rows) - len(finite_readings)
            expected.append(
                (
                    *key,
                    jump_count / len(deltas),
                    deltas.count(0) / len(deltas),
                    missing_count / len(rows),
                )
            )
    actual = collect_tuples(learning.sensor_behaviour_clusters(spark, data_dir))
    assert_rows([row[:5] for row in actual], expected)

    def sum_squared_deviations(rows):
        return (
            len(rows) * np.var([row[2:5] for row in rows], axis=0).sum() if rows else 0
        )

    assert {row[5] for row in actual} <= {0, 1, 2, 3}
    assert (
        sum(
            sum_squared_deviations([row for row in actual if row[5] == cluster])
            for cluster in range(4)
        )
        <= sum_squared_deviations(actual) / 2
    )


def test_every_held_out_reading_is_scored_once(spark, data_dir):
    cutoff = get_history_cutoff(data_dir)
    held_out_rows = [
        row
        for row in read_table_rows(data_dir, "sensor_readings")
        if row["seq"] > cutoff
    ]
    actual = collect_tuples(learning.sensor_anomaly_scores(spark, data_dir))
    assert_rows(
        [row[:4] for row in actual], [tuple(row.values())[:4] for row in held_out_rows]
    )
    assert all(score is None or score >= 0 for *_, score, _ in actual)
