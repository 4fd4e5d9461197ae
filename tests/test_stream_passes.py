"""Test stream processing passes, parallelism and memory use. All sensors and readings are synthetic."""

from dataclasses import replace
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import functions as F

from keystrand.examples import CountAndExtremeTracker, LatestReadingTracker
from keystrand.jobs.alerts import saved_readings, start_alerts
from keystrand.jobs.status import start_sensor_status
from keystrand.plans.common import create_table
from keystrand.session import overriding
from keystrand.sources.literals import from_rows
from keystrand.sources.tables import SCHEMAS
from keystrand.streaming import carry, processors, state
from keystrand.streaming.replay import Replay
from keystrand.streaming.snapshots import Snapshot
from tests.support import assert_rows
from tests.test_stream_growth import run_processor_in_two_batches, readings


class StoreLoggingProcessor(LatestReadingTracker):
    def __init__(self, path):
        self._path = path

    def store(self, record):
        with open(self._path, "a") as log_file:
            log_file.write(f"{record['seq']}\n")
        super().store(record)


def test_lookup_processor_stores_each_record_once_for_non_hot_keys(spark, tmp_path):
    result_df, _ = run_processor_in_two_batches(
        readings(spark, 600, sensors=100),
        StoreLoggingProcessor(str(tmp_path / "stored")),
    )
    assert_rows(
        result_df.select("seq", "humidity"), [(n, float(n)) for n in range(600)]
    )
    assert sorted(map(int, (tmp_path / "stored").read_text().split())) == list(
        range(600)
    )


def test_map_state_survives_hot_key_transitions_and_snapshot_restore(spark, tmp_path):
    seq = F.col("seq")
    sensor_id = F.when((seq % 2 == 0) & seq.between(3000, 5999), "0").otherwise(
        F.col("sensor_id")
    )
    kind = F.when(seq % 1700 == 0, "temperature").otherwise("humidity")
    df = readings(spark, 9000, sensors=100).withColumns(
        {"sensor_id": sensor_id, "kind": kind}
    )
    replay = Replay(df, ["seq"], min_batches=1, stage=F.floor(seq / 3000))
    sink = create_table(spark, "results")
    snapshot = Snapshot(spark, str(tmp_path), "cool", processors.PROCESSOR_STATE_SCHEMA)
    processor = LatestReadingTracker()
    args = (replay.stream(), ["sensor_id"], ["seq"], processor, processor.result, sink)
    redeployed_options = replay.redeployed()
    replay.run(
        lambda: processors.start_processor(*args, replay.options),
        restart=False,
        last_stage=0,
    )
    snapshot.save(
        processors.read_processor_state(spark, replay.options.checkpoint),
        replay.options.checkpoint,
    )
    replay.run(
        lambda: processors.start_processor(*args, redeployed_options, snapshot),
        restart=False,
    )
    state_by_sensor, expected = {}, []
    for row in df.collect():
        sensor_state = state_by_sensor.setdefault(row.sensor_id, {})
        sensor_state[row.kind] = row.reading
        expected.append(
            (
                row.seq,
                row.sensor_id,
                len(sensor_state),
                sensor_state.get("temperature"),
                sensor_state.get("humidity"),
            )
        )
    assert_rows(sink.read(), expected)


def test_markers_are_added_only_for_compacted_keys_and_are_not_restore_rows():
    columns = {
        "_key": list("hhhrr"),
        "_map": ["latest", *[None] * 4],
        "_is_record": [False, *[True] * 4],
    }
    marked_block = processors._compact_with_markers(
        lambda block: block.take([0, 2, 3, 4]), pa.table(columns)
    )
    assert marked_block.slice(4).to_pylist() == [
        {"_key": "h", "_map": None, "_is_record": False}
    ]


def test_key_spanning_many_blocks_uses_external_merge_sort(
    spark, tiny_slices, monkeypatch
):
    class SpillingSorter(state.ExternalSorter):
        def _next_limit(self):
            return 0

    monkeypatch.setattr(state, "ExternalSorter", SpillingSorter)
    monkeypatch.setattr(state, "_BLOCK_BYTES", 20_000)
    df = readings(spark, 3000, sensors=1).orderBy(F.xxhash64("seq"))
    result_df, _ = run_processor_in_two_batches(
        df, CountAndExtremeTracker("lowest", min)
    )
    assert_rows(
        result_df.select("seq", "n_readings"), [(n, n + 1) for n in range(3000)]
    )


def test_alert_detection_uses_all_cores_regardless_of_state_partitions(spark):
    replay = Replay(readings(spark, 100), ["seq"], min_batches=1)
    partition_counts = []
    sink = SimpleNamespace(
        write=lambda df, batch_id: partition_counts.append(df.rdd.getNumPartitions())
    )
    options = replace(replay.options, state_partitions=1)
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        replay.run(lambda: start_alerts(replay.stream(), sink, options), restart=False)
    assert partition_counts == [spark.sparkContext.defaultParallelism]


def test_summaries_do_not_duplicate_string_keys_and_round_trip_through_state(
    spark, monkeypatch
):
    original_last_of_each = carry._last_of_each

    def run_with_payload_check(group_cols, order_cols, block):
        if any(b"sensor_id" in row for row in block["row"].to_pylist()):
            raise ValueError("a summary repeats its key")
        return original_last_of_each(group_cols, order_cols, block)

    monkeypatch.setattr(carry, "_last_of_each", run_with_payload_check)
    key_values = (
        None,
        "",
        "null",
        'a","b',
        "\\",
        '\\"',
        "\n\0",
        "%b{}",
        "\u00e9\U0001f321",
    )
    reading_values = None, float("nan"), float("-inf"), 0.1
    series_keys = [(sensor_id, kind) for sensor_id in key_values for kind in key_values]
    rows = [
        (n, *key, reading_values[n % len(reading_values)], 0)
        for n, key in enumerate(series_keys)
    ]
    replay = Replay(from_rows(spark, rows, SCHEMAS["sensor_readings"]), ["seq"], 1)
    sink = create_table(spark, "alerts")
    replay.run(
        lambda: start_alerts(replay.stream(), sink, replay.options), restart=False
    )
    assert_rows(
        saved_readings(spark, replay.options.checkpoint), [row[1:4] for row in rows]
    )


def pack_batches(batch_count):
    """Run the packing task in-process on `batch_count` batches of 10,000 rows and return its output batches."""
    pack_partition = state._pack(
        SimpleNamespace(mapInArrow=lambda func, _: func), lambda block: block
    )
    row_ids = range(10_000)
    batch = pa.record_batch(
        {
            "_key": [f"{n:090}" for n in row_ids],
            state.BUCKET: [n % state.NUM_BUCKETS for n in row_ids],
        }
    )
    return pack_partition(iter([batch] * batch_count))


def test_packing_allocates_from_system_pool_and_releases_memory(spark):
    system_pool = pa.system_memory_pool()
    default_backend = pa.default_memory_pool().backend_name
    baseline_bytes = system_pool.bytes_allocated()
    assert (
        max(system_pool.bytes_allocated() for _ in pack_batches(10))
        > baseline_bytes + state._BLOCK_BYTES / 2
    )
    assert (
        system_pool.bytes_allocated() == baseline_bytes
        and pa.default_memory_pool().backend_name == default_backend
    )


def test_packing_emits_small_batches_and_keeps_one_block_copy_in_memory(spark):
    system_pool = pa.system_memory_pool()
    baseline_bytes = system_pool.bytes_allocated()
    output_bytes, allocated_bytes = zip(
        *(
            (batch.nbytes, system_pool.bytes_allocated() - baseline_bytes)
            for batch in pack_batches(30)
        )
    )
    assert sum(output_bytes) > 30 * 10_000 * 90
    assert (
        max(output_bytes) < state._BLOCK_BYTES / 8
        and max(allocated_bytes) < 1.5 * state._BLOCK_BYTES
    )


def test_status_job_caches_batches_uncompressed_without_changing_session_config(spark):
    config_key = "spark.sql.inMemoryColumnarStorage.compressed"
    observed_values = []
    quarantine = SimpleNamespace(
        write=lambda df, batch_id: observed_values.append(
            df.sparkSession.conf.get(config_key)
        )
    )
    replay = Replay(readings(spark, 6, sensors=2), ["seq"], min_batches=1)
    table = create_table(spark, "status")
    replay.run(
        lambda: start_sensor_status(replay.stream(), table, quarantine, replay.options),
        restart=False,
    )
    assert_rows(
        table.read(), [("0", "humidity", 4, 4.0, 1), ("1", "humidity", 5, 5.0, 2)]
    )
    assert observed_values == ["false"] and spark.conf.get(config_key) == "true"
