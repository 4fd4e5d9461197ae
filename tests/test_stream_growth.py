"""Test that stateful streams stay efficient as key and row counts grow. All sensors and readings are synthetic."""

import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keystrand.examples import CountAndExtremeTracker, LatestReadingTracker
from keystrand.jobs.alerts import ALERT_STATE_SCHEMA, saved_readings, start_alerts
from keystrand.jobs.status import start_sensor_status
from keystrand.plans import alerts, shards
from keystrand.plans.common import create_table
from keystrand.sources.literals import from_rows
from keystrand.sources.tables import SCHEMAS
from keystrand.streaming import carry, processors, state
from keystrand.streaming.replay import Replay
from keystrand.streaming.snapshots import Snapshot
from tests.support import assert_rows

SENSOR_COUNT = 5000


class FakeMapState(dict):
    requests = 0

    def getValue(self, key):
        self.requests += 1
        return self.get(key)

    def updateValue(self, key, value):
        self.requests += 1
        self[key] = value


def readings(spark, row_count, sensors=SENSOR_COUNT):
    """Generate readings round-robin across sensors, using the row index as the reading value."""
    sensor_id = (F.col("id") % sensors).cast("string")
    reading = F.col("id").cast("double")
    df = spark.range(row_count, numPartitions=1).select(
        "id", sensor_id, F.lit("humidity"), reading, "id"
    )
    return df.toDF("seq", "sensor_id", "kind", "reading", "event_ms")


def count_state_rows(spark, checkpoint):
    return (
        spark.read.format("statestore")
        .option("stateVarName", "entries")
        .load(checkpoint)
        .count()
    )


def run_processor_in_two_batches(df, processor):
    """Run a processor over two micro-batches and return its output and the state store row count."""
    replay = Replay(df, ["seq"])
    sink = create_table(df.sparkSession, "results")
    args = ["sensor_id"], ["seq"], processor, processor.result, sink, replay.options
    replay.run(
        lambda: processors.start_processor(replay.stream(), *args), restart=False
    )
    return sink.read(), count_state_rows(df.sparkSession, replay.options.checkpoint)


def test_processor_keys_share_state_store_rows(spark):
    result_df, state_row_count = run_processor_in_two_batches(
        readings(spark, 2 * SENSOR_COUNT), CountAndExtremeTracker("lowest", min)
    )
    expected = [
        (n, n // SENSOR_COUNT + 1, float(n % SENSOR_COUNT))
        for n in range(2 * SENSOR_COUNT)
    ]
    assert_rows(result_df.select("seq", "n_readings", "lowest"), expected)
    assert state_row_count <= 2 * state.NUM_BUCKETS


def test_state_pages_keep_all_entries_and_stay_small_as_bucket_grows():
    map_state = FakeMapState()
    expected = {}
    rng = random.Random(1)
    for update_count in 1, 3, 40, 2, 900, 1, 6000, 5, 20_000, 1:
        bucket_state = state.BucketState(map_state)
        for key in map(str, rng.choices(range(2 * update_count), k=update_count)):
            assert bucket_state.get(key) == expected.get(key)
            expected[key] = rng.randbytes(rng.randrange(200))
            bucket_state.put(key, expected[key])
        bucket_state.save()
    assert (
        max(len(page) for (page,) in map_state.values()) < 100_000
        and map_state.requests < len(expected) / 50
    )
    map_state.requests = 0
    bucket_state = state.BucketState(map_state)
    assert bucket_state.get("absent") is None and map_state.requests == 2
    assert {key: bucket_state.get(key) for key in expected} == expected


def test_lookup_processor_keys_share_state_store_rows(spark):
    df = readings(spark, 2 * SENSOR_COUNT).withColumn(
        "kind", F.when(F.col("seq") < SENSOR_COUNT, F.col("kind"))
    )
    result_df, state_row_count = run_processor_in_two_batches(
        df, LatestReadingTracker()
    )
    assert_rows(
        result_df.select("seq", "humidity"),
        [(n, float(n % SENSOR_COUNT)) for n in range(2 * SENSOR_COUNT)],
    )
    assert state_row_count <= 2 * state.NUM_BUCKETS


def test_hot_key_compaction_keeps_only_latest_state_updates():
    key_kind_pairs = (
        [("hot", "a"), ("hot", "b")] * 50 + [("hot", None)] * 3 + [("rare", "a")] * 2
    )
    records = [
        {"seq": n, "kind": kind, "reading": 1.0, "_key": key}
        for n, (key, kind) in enumerate(key_kind_pairs)
    ]
    block = pa.Table.from_pylist(
        [record | {"_is_record": True} for record in reversed(records)]
    )
    compacted_block = processors._compact_hot_keys(
        LatestReadingTracker(), ["seq", "kind", "reading"], ["seq"], block
    )
    assert sorted(compacted_block["seq"].to_pylist()) == [98, 99, 102, 103, 104]


def test_replay_distributes_sorted_table_across_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    replay = Replay(readings(spark, 3000 * cores), ["seq"], batch_rows=1000 * cores)
    replay.release_rest()
    counts_by_batch = [
        [pq.read_metadata(f).num_rows for f in batch_dir.glob("*.parquet")]
        for batch_dir in Path(replay.inbox).iterdir()
    ]
    assert (
        list(map(len, counts_by_batch)) == [cores] * 3
        and sum(map(sum, counts_by_batch)) == 3000 * cores
    )
    assert all(
        max(file_row_counts) < 1.5 * min(file_row_counts)
        for file_row_counts in counts_by_batch
    )


@pytest.fixture
def small_blocks(tiny_slices, monkeypatch):
    """Limit blocks to 2,000 bytes and fail any stream that passes a much larger summary block to Python."""
    original_last_of_each = carry._last_of_each

    def run_with_size_check(group_cols, order_cols, block):
        if block.nbytes > 6000:
            raise MemoryError(f"a block of {block.nbytes} bytes")
        return original_last_of_each(group_cols, order_cols, block)

    monkeypatch.setattr(state, "_BLOCK_BYTES", 2000)
    monkeypatch.setattr(carry, "_last_of_each", run_with_size_check)


def test_alert_stream_limits_block_size(spark, tmp_path, small_blocks):
    readings(spark, 900, sensors=3).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    alerts_df = alerts.sensor_alert_stream(spark, str(tmp_path)).where(
        F.col("emit_idx") == 0
    )
    assert_rows(alerts_df.select("seq", "delta"), [(n, 3.0) for n in range(4, 900)])


def test_snapshot_restores_into_state_pages_and_newer_readings_overwrite_entries(
    spark, tmp_path
):
    snapshot = Snapshot(spark, str(tmp_path), "large", ALERT_STATE_SCHEMA)
    series_count = 6 * SENSOR_COUNT
    snapshot.save(
        readings(spark, series_count, series_count).select(
            "sensor_id", "kind", F.lit(-5.0).alias("reading")
        )
    )
    replay = Replay(readings(spark, 100), ["seq"])
    sink = create_table(spark, "alerts")
    replay.run(
        lambda: start_alerts(
            replay.stream(), sink, replay.options, restore=snapshot, only_alerts=True
        )
    )
    assert_rows(sink.read().select("seq", "delta"), [(n, n + 5.0) for n in range(100)])
    expected = [
        (str(n), "humidity", float(n) if n < 100 else -5.0) for n in range(series_count)
    ]
    assert_rows(saved_readings(spark, replay.options.checkpoint), expected)
    assert count_state_rows(spark, replay.options.checkpoint) <= 2 * state.NUM_BUCKETS


def test_file_alert_stream_limits_block_size_for_large_files(
    spark, tmp_path, small_blocks
):
    body = json.dumps(
        [
            {"id": "s", "kind": "k", "value": 1 + n / 2, "timestamp": 0}
            for n in range(400)
        ]
    )
    files_df = from_rows(
        spark, [(n, f"{n}.json", body) for n in range(2)], SCHEMAS["sensor_files"]
    )
    files_df.write.parquet(f"{tmp_path}/sensor_files.parquet")
    lines_df = alerts.sensor_file_alert_stream(spark, str(tmp_path))
    assert lines_df.count() == 801
    assert_rows(
        lines_df.where(F.col("emit_idx") == 0).select("file_id", "pos"), [(1, 0)]
    )


def test_shard_alert_stream_limits_block_size(spark, tmp_path, small_blocks):
    payloads = [
        json.dumps({"id": "s", "kind": "k", "value": 1 + 2 * n}).encode()
        for n in range(400)
    ]
    sent_at = datetime(2025, 3, 4, tzinfo=UTC)
    records = [
        ("shard", str(10**55 + n), "s", payload, sent_at)
        for n, payload in enumerate(payloads)
    ]
    from_rows(spark, records, SCHEMAS["shard_records"]).write.parquet(
        f"{tmp_path}/shard_records.parquet"
    )
    expected = [
        (f"id=s|value={1.0 + 2 * n}|message=Sensor offset alert!|delta=2.0",)
        for n in range(1, 400)
    ]
    assert_rows(
        shards.shard_alerts_to_topic(spark, str(tmp_path)).select("line"), expected
    )


def test_status_job_series_share_state_store_rows(spark):
    replay = Replay(readings(spark, 2 * SENSOR_COUNT), ["seq"])
    table = create_table(spark, "status")
    quarantine = create_table(spark, "quarantine")
    replay.run(
        lambda: start_sensor_status(replay.stream(), table, quarantine, replay.options),
        restart=False,
    )
    final_df = table.read().where(F.col("last_seq") >= SENSOR_COUNT)
    assert_rows(
        final_df.select("last_seq", "alerts"),
        [(SENSOR_COUNT + n, int(n > 0)) for n in range(SENSOR_COUNT)],
    )
    assert (
        count_state_rows(spark, f"{replay.options.checkpoint}/count")
        <= 2 * state.NUM_BUCKETS
    )
