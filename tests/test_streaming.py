"""Streaming tests. Each ``feed`` call appends a file and runs the job until all available input is processed."""

import itertools
import os
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from keystrand.connectors.kafka import TopicFolder
from keystrand.jobs.alerts import ALERT_STATE_SCHEMA, saved_readings, start_alerts
from keystrand.jobs.tables import start_fan_out
from keystrand.jobs.topics import (
    read_archive,
    start_archive,
    start_deduplication,
    start_replay_since,
)
from keystrand.jobs.totals import start_totals
from keystrand.operators.alerts import JumpRule, alerts_and_readings
from keystrand.operators.user_code import map_records
from keystrand.plans.alerts import sensor_alert_stream
from keystrand.plans.alerts_sql import ALERTS_AND_READINGS
from keystrand.plans.common import create_table
from keystrand.plans.totals import running_total_stream
from keystrand.plans.totals_sql import RUNNING_TOTALS
from keystrand.sinks.folders import UpsertTable
from keystrand.sources.literals import from_rows
from keystrand.sources.tables import SCHEMAS, stream_with_table_schema
from keystrand.streaming.intake import Spool
from keystrand.streaming.replay import FailOnceSink, Replay
from keystrand.streaming.runner import StreamOptions, start_stream
from keystrand.streaming.silences import SILENCE_KEY, silence_changes
from keystrand.streaming.snapshots import Snapshot
from keystrand.streaming.supervisor import Supervisor
from keystrand.workspace import Scratch, new_folder_path
from tests.support import RecordingSink, assert_matches_sql, assert_rows, collect_tuples

NAN = float("nan")
KEY_VALUES = st.sampled_from(["a", "null", None])
READINGS = st.tuples(
    KEY_VALUES,
    KEY_VALUES,
    st.sampled_from([1.2, 2.2, 50.0, None, NAN, -0.0]) | st.floats(),
)


class StreamHarness:
    def __init__(self, spark, table, start):
        self.spark = spark
        self.table = table
        self.start = start
        self.folder = new_folder_path(spark, "inbox")
        self.options = StreamOptions(
            new_folder_path(spark, "checkpoint"), drain=True, state_partitions=2
        )

    def feed(self, *rows):
        from_rows(self.spark, rows, SCHEMAS[self.table]).write.mode("append").parquet(
            self.folder
        )
        query = self.start(
            stream_with_table_schema(self.spark, self.folder, self.table), self.options
        )
        query.awaitTermination()
        return query


def test_batch_order_takes_precedence_over_order_column(spark):
    sink = create_table(spark, "alerts")
    harness = StreamHarness(
        spark,
        "sensor_readings",
        lambda df, options: start_alerts(df, sink, options, only_alerts=True),
    )
    harness.feed((9, "s", "k", 20.0, 0), (8, "s", "k", 10.0, 0))
    harness.feed((1, "s", "k", 50.0, 0))
    harness.feed((5, "s", "k", 50.5, 0))
    assert_rows(sink.read().select("seq", "delta"), [(9, 10.0), (1, 30.0)])


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    batches=st.lists(
        st.lists(READINGS, min_size=5, max_size=25), min_size=3, max_size=3
    )
)
def test_stream_matches_batch_for_any_input_split(spark, batches):
    sink = create_table(spark, "alerts")
    seq_counter = itertools.count()
    harness = StreamHarness(
        spark, "sensor_readings", lambda df, options: start_alerts(df, sink, options)
    )
    for batch in batches:
        harness.feed(*reversed([(next(seq_counter), *reading, 0) for reading in batch]))
    assert_rows(
        sink.read(),
        collect_tuples(alerts_and_readings(spark.read.parquet(harness.folder))),
    )


def test_snapshot_restores_into_new_job_and_original_job_still_resumes(spark, tmp_path):
    sink = create_table(spark, "alerts")
    harness = StreamHarness(
        spark,
        "sensor_readings",
        lambda df, options: start_alerts(df, sink, options, only_alerts=True),
    )
    state = [("s", "k", 10.0), (None, "k", None), ("s", None, NAN), ("idle", "k", 1.0)]
    harness.feed(*[(seq, *row, 0) for seq, row in enumerate(state)])
    snapshot = Snapshot(spark, str(tmp_path), "monday", ALERT_STATE_SCHEMA)
    snapshot.save(saved_readings(spark, harness.options.checkpoint))
    assert_rows(snapshot.read(), state)
    snapshot_files = {path: path.read_bytes() for path in Path(snapshot.path).iterdir()}

    restored_harness = StreamHarness(
        spark,
        "sensor_readings",
        lambda df, options: start_alerts(
            df, sink, options, JumpRule(5), snapshot, True
        ),
    )
    restored_harness.options = replace(restored_harness.options, state_partitions=3)
    restored_harness.feed((10, "s", "k", 16.0, 0), (11, "s", "k", 20.0, 0))
    restored_harness.feed((12, "s", "k", 21.0, 0), (13, "idle", "k", 8.0, 0))
    harness.feed((20, "s", "k", 12.0, 0))

    assert_rows(sink.read().select("seq", "delta"), [(10, 6.0), (13, 7.0), (20, 2.0)])
    with pytest.raises(FileExistsError):
        snapshot.save(snapshot.read())
    assert {
        path: path.read_bytes() for path in Path(snapshot.path).iterdir()
    } == snapshot_files


def test_batch_writes_state_only_for_updated_keys(spark):
    sink = create_table(spark, "alerts")
    harness = StreamHarness(
        spark,
        "sensor_readings",
        lambda df, options: start_alerts(df, sink, options, only_alerts=True),
    )
    harness.feed(*[(n, f"sensor {n}", "k", 1.0, 0) for n in range(60_000)])
    harness.feed((60_000, "sensor 7", "k", 9.0, 0))
    changelogs = Path(harness.options.checkpoint).glob("state/0/*/2.changelog")
    assert 0 < sum(changelog.stat().st_size for changelog in changelogs) < 600
    assert_rows(sink.read().select("seq", "delta"), [(60_000, 8.0)])


def test_backlog_is_fully_processed_in_bounded_batches_regardless_of_file_age(
    spark, tmp_path
):
    sink = RecordingSink("row_id")
    options = StreamOptions(str(tmp_path / "job"), drain=True)
    for folder, count in ("new", 1), ("old", 5):
        spark.range(count, numPartitions=count).toDF("row_id").write.parquet(
            str(tmp_path / "in" / folder)
        )
        for path in tmp_path.glob("in/old/*"):
            os.utime(path, (0, 0))
        start_stream(
            stream_with_table_schema(spark, str(tmp_path / "in"), "source_rows", 2),
            sink.write,
            options,
        ).awaitTermination()
    assert list(map(len, sink.writes)) == [1, 2, 2, 1]


def test_spool_deletes_old_fetches_only_within_a_batch_to_avoid_listing_race(
    spark, tmp_path, monkeypatch
):
    spool = Spool(spark, str(tmp_path), "id bigint")
    sink = RecordingSink("id")
    original_remove = Scratch.remove
    batch_ids = []

    def record_batch_id_and_remove(folder):
        if "/fetch-" in folder.path:
            batch_ids.append(
                spark.sparkContext.getLocalProperty("streaming.sql.batchId")
            )
        original_remove(folder)

    def feed():
        return (
            spool.add(spark.range(n, n + 1), lambda _: {"after": n}) for n in range(5)
        )

    monkeypatch.setattr(Scratch, "remove", record_batch_id_and_remove)
    options = StreamOptions(str(tmp_path), drain=True)
    spool.start(
        lambda df, options: start_stream(df, sink.write, options), options, feed
    ).awaitTermination()
    assert sink.writes == [[n] for n in range(5)] and batch_ids == ["2", "3", "4"]


def test_replay_limits_files_per_batch_to_core_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    replay = Replay(spark.range(5000, numPartitions=5 * num_cores), min_batches=6)
    replay.release_rest()
    assert len(list(Path(replay.inbox).glob("*/*.parquet"))) <= 6 * num_cores


def test_streaming_totals_reject_floating_point_values(spark, tmp_path):
    readings_df = stream_with_table_schema(spark, str(tmp_path), "sensor_readings")
    options = StreamOptions(str(tmp_path / "job"))
    with pytest.raises(TypeError, match="integer or a decimal"):
        start_totals(
            readings_df,
            create_table(spark, "totals"),
            options,
            keys=["sensor_id"],
            value="reading",
        )


def test_totals_resume_and_fail_on_overflow(spark):
    sink = create_table(spark, "totals")
    harness = StreamHarness(
        spark, "keyed_amounts", lambda df, options: start_totals(df, sink, options)
    )
    harness.feed(*[(n, "k", n) for n in range(4)])
    harness.feed(*[(n, "k", n) for n in range(4, 7)])
    assert [total for *_, total in sorted(collect_tuples(sink.read()))] == [
        0,
        1,
        3,
        6,
        10,
        15,
        21,
    ]
    with pytest.raises(Exception, match="overflows 64 bits"):
        harness.feed((7, "k", 2**63 - 21))


def test_stateful_batch_retry_is_idempotent(spark):
    table = create_table(spark, "totals")
    sink = FailOnceSink(table, after_write=True)
    harness = StreamHarness(
        spark, "keyed_amounts", lambda df, options: start_totals(df, sink, options)
    )
    harness.feed((0, "k", 1))
    with pytest.raises(Exception, match="PlannedFailure"):
        harness.feed((1, "k", 10))
    harness.feed((2, "k", 100))
    assert_rows(table.read().select("total"), [(1,), (11,), (111,)])


def test_fan_out_recovers_from_failure_between_sinks(spark):
    first_table = create_table(spark, "first")
    second_table = create_table(spark, "second")
    sinks = [first_table, FailOnceSink(second_table, after_write=False)]
    harness = StreamHarness(
        spark, "source_rows", lambda df, options: start_fan_out(df, sinks, options)
    )
    harness.feed((1, "a"))
    with pytest.raises(Exception, match="PlannedFailure"):
        harness.feed((1, "a"))
    assert (first_table.read().count(), second_table.read().count()) == (2, 1)
    harness.feed((2, "b"))
    for sink in first_table, second_table:
        assert_rows(sink.read(), [(1, "a"), (1, "a"), (2, "b")])


def test_cached_batch_is_materialized_before_write(spark):
    replay = Replay(spark.range(10), min_batches=1)
    processed_count = spark.sparkContext.accumulator(0)
    instrumented_df = map_records(
        replay.stream(), lambda record: processed_count.add(1) or record, "id bigint"
    )
    observed_counts = []

    def record_counts(batch_df, label):
        observed_counts.extend(
            [processed_count.value, batch_df.count(), processed_count.value]
        )

    replay.run(
        lambda: start_stream(instrumented_df, record_counts, replay.options, cache=True)
    )
    assert observed_counts == [10, 10, 10]


def test_late_readings_split_shorten_and_remove_gaps(spark):
    table = UpsertTable(
        spark,
        new_folder_path(spark, "silences"),
        SILENCE_KEY,
        ["revision"],
        "withdrawn",
    )
    sink = FailOnceSink(table, after_write=True)
    harness = StreamHarness(
        spark,
        "sensor_readings",
        lambda df, options: start_stream(silence_changes(df, 10), sink.write, options),
    )

    def feed_and_collect_gaps(*timestamps_ms):
        harness.feed(
            *[(0, "s", "k", 1.0, timestamp_ms) for timestamp_ms in timestamps_ms]
        )
        return sorted(collect_tuples(table.read().select("from_ms", "to_ms")))

    assert feed_and_collect_gaps(0, 100) == [(0, 100)]
    with pytest.raises(Exception, match="PlannedFailure"):
        feed_and_collect_gaps(20)
    assert feed_and_collect_gaps(95) == [(0, 20), (20, 95)]
    assert feed_and_collect_gaps(10, 25) == [(25, 95)]


def test_deduplication_survives_restart_and_requires_all_key_fields_to_match(spark):
    def deduplicate(folder, sink, options):
        return start_deduplication(TopicFolder(spark, folder), sink, options)

    first_pass_sink = create_table(spark, "firsts")
    second_pass_sink = create_table(spark, "again")
    harness = StreamHarness(
        spark,
        "topic_records",
        lambda _, options: deduplicate(harness.folder, first_pass_sink, options),
    )
    sent_at = datetime(2025, 3, 4, tzinfo=UTC)
    records = [
        (None, b"", sent_at),
        (b"", None, sent_at),
        (None, b"", sent_at + timedelta.resolution),
    ]
    harness.feed(
        *[("t", 0, offset, *record, 0) for offset, record in enumerate(records * 2)]
    )
    harness.feed(("t", 0, 9, *records[0], 0), ("t", 1, 9, *records[0], 0))
    assert_rows(
        first_pass_sink.read().select("partition_no", "record_offset"),
        [(0, 0), (0, 1), (0, 2), (1, 9)],
    )
    deduplicate(
        first_pass_sink.path,
        second_pass_sink,
        replace(harness.options, checkpoint=new_folder_path(spark, "job")),
    ).awaitTermination()
    assert_rows(second_pass_sink.read(), collect_tuples(first_pass_sink.read()))


def test_archive_preserves_records_and_partitions_by_utc_day(spark, tmp_path):
    harness = StreamHarness(
        spark,
        "topic_records",
        lambda _, options: start_archive(
            TopicFolder(spark, harness.folder), archive_path, options
        ),
    )
    archive_path = str(tmp_path)
    midnight = datetime(2025, 3, 4, tzinfo=UTC)
    records = [
        ("t", 0, 1, b"k", b"\xff", midnight, 0),
        ("t", 0, 2, None, None, midnight - timedelta.resolution, 1),
    ]
    harness.feed(records[0], ("o" * 249, *records[0][1:]))
    harness.feed(records[1])
    assert sorted(path.name for path in tmp_path.glob("topic=t/*")) == [
        "day=2025-03-03",
        "day=2025-03-04",
    ]
    assert (tmp_path / f"topic={'o' * 249}").is_dir()
    columns = StructType.fromDDL(SCHEMAS["topic_records"]).names
    assert_rows(read_archive(spark, archive_path, "t").select(*columns), records)


def test_replay_from_timestamp_reports_start_offsets_once(spark):
    def start_replay(_, options):
        return start_replay_since(
            TopicFolder(spark, harness.folder), noon, sink, report_sink, options
        )

    noon = datetime(2025, 3, 4, 12, tzinfo=UTC)
    sink = RecordingSink("record_offset")
    report_sink = RecordingSink("start_offset")
    harness = StreamHarness(spark, "topic_records", start_replay)
    harness.feed(
        ("t", 0, 1, None, b"", noon - timedelta.resolution, 0),
        ("t", 0, 2, None, b"", noon, 0),
    )
    harness.feed(("t", 0, 3, None, b"", noon - timedelta.resolution, 0))
    assert (sink.writes, report_sink.writes) == ([[2], [3]], [[2]])


def test_supervisor_raises_after_max_restarts_without_progress(spark, tmp_path):
    attempts = []

    def fail_write(batch_df, label):
        attempts.append(label)
        raise ConnectionError("destination is down")

    spark.range(1).write.parquet(str(tmp_path / "in"))
    stream_df = stream_with_table_schema(spark, str(tmp_path / "in"), "source_rows")
    options = StreamOptions(str(tmp_path / "job"))
    with pytest.raises(Exception, match="destination is down"):
        Supervisor(
            lambda: start_stream(stream_df, fail_write, options),
            restarts=2,
            first_pause_s=0,
        ).run()
    assert attempts == attempts[:1] * 3


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (sensor_alert_stream, ALERTS_AND_READINGS),
        (running_total_stream, RUNNING_TOTALS),
    ],
    ids=["alerts", "totals"],
)
def test_micro_batch_can_be_recomputed_after_simulated_executor_loss(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_replay_delivers_bounded_batches_in_order_across_restart(spark):
    replay = Replay(spark.range(1000).repartition(5), ["id"], batch_rows=90)
    batches = []
    batch_counts_at_start = []

    def start_query():
        batch_counts_at_start.append(len(batches))
        return start_stream(
            replay.stream(),
            lambda batch_df, _: batches.append(sorted(collect_tuples(batch_df))),
            replay.options,
        )

    replay.run(start_query)
    assert [row_id for batch in batches for (row_id,) in batch] == list(range(1000))
    assert max(map(len, batches)) < 2 * 90
    assert batch_counts_at_start == [0, len(batches) // 2]
