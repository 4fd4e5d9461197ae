"""Test how many times streams read each micro-batch. All sensors and readings are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from keystrand.examples import LatestReadingTracker
from keystrand.jobs import status
from keystrand.operators.alerts import SERIES_KEY, JumpRule
from keystrand.operators.processors import LookupProcessor
from keystrand.operators.user_code import map_records, process_keyed
from keystrand.plans.common import create_table
from keystrand.sinks.folders import UpsertTable
from keystrand.sources.literals import from_rows
from keystrand.sources.tables import SCHEMAS, read_parquet_stream
from keystrand.streaming import processors
from keystrand.streaming.replay import FailOnceSink, Replay
from keystrand.streaming.runner import StreamOptions
from keystrand.workspace import new_folder_path
from tests.support import assert_rows, collect_tuples
from tests.test_stream_growth import readings

NAN, INFINITY = float("nan"), float("inf")


class EchoProcessor(LookupProcessor):
    result = "seq bigint, record string, before bigint"

    def setup(self, state):
        self._last = state.value("last", "bigint")

    def store(self, record):
        self._last.set(record["seq"])

    def process(self, record):
        yield record["seq"], repr(record), self._last.get()
        self.store(record)


def feed(start_query, *batches):
    """Run the streaming query once per batch and return the number of source rows read in each run."""
    spark = batches[0].sparkSession
    input_row_counts = []
    input_dir = new_folder_path(spark, "inbox")
    options = StreamOptions(new_folder_path(spark, "job"), True, state_partitions=4)
    for batch_df in batches:
        batch_df.coalesce(1).write.mode("append").parquet(input_dir)
        query = start_query(
            read_parquet_stream(spark, input_dir, batch_df.schema), options
        )
        query.awaitTermination()
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    return input_row_counts


def make_sensor_query_starter(processor, sink):
    args = ["sensor_id"], ["seq"], processor, processor.result, sink
    return lambda stream_df, options: processors.start_processor(
        stream_df, *args, options
    )


def test_lookup_processor_reads_source_once_with_and_without_hot_keys(spark):
    sink = create_table(spark, "results")
    skewed_df = readings(spark, 500, sensors=2)
    uniform_df = readings(spark, 300)
    assert feed(
        make_sensor_query_starter(LatestReadingTracker(), sink), skewed_df, uniform_df
    ) == [500, 300]
    assert_rows(
        sink.read().select("seq", "humidity"),
        [(n, float(n)) for n in (*range(500), *range(300))],
    )


def test_hot_key_records_are_distributed_across_all_state_partitions(
    spark, monkeypatch
):
    original_run_processor = processors.run_processor
    partition_sizes = []

    def run_and_record_partition_sizes(df, *args):
        partition_sizes.extend(
            count
            for _, count in df.groupBy(F.spark_partition_id())
            .agg(F.count("seq"))
            .collect()
        )
        return original_run_processor(df, *args)

    monkeypatch.setattr(processors, "run_processor", run_and_record_partition_sizes)
    feed(
        make_sensor_query_starter(
            LatestReadingTracker(), SimpleNamespace(write=lambda *_: None)
        ),
        readings(spark, 100_000, sensors=1),
    )
    assert (
        sum(partition_sizes) == 100_000
        and len(partition_sizes) == 4
        and max(partition_sizes) < 40_000
    )


def test_hot_null_key_preserves_edge_case_and_duplicate_records_across_empty_batch(
    spark,
):
    sensor_ids = (None, None, None, "null", "")
    kinds = ("temperature", "humidity", None, "")
    values = 1.5, None, NAN, INFINITY, -0.0, 2.5, 7.0
    records = [
        (n, sensor_ids[n % 5] if n % 50 else "rare", kinds[n % 4], values[n % 7], None)
        for n in range(400)
    ]
    df = from_rows(spark, records + records[::3], SCHEMAS["sensor_readings"])
    sink = create_table(spark, "results")
    processor = LatestReadingTracker()
    feed(
        make_sensor_query_starter(processor, sink),
        df.where("seq < 200"),
        df.limit(0),
        df.where("seq >= 200"),
    )
    assert_rows(
        sink.read(),
        collect_tuples(
            process_keyed(df, ["sensor_id"], ["seq"], processor, processor.result)
        ),
    )


def test_hot_key_records_reach_processor_unchanged(spark):
    value_exprs = [
        "9223372036854775807 - id",
        "double('NaN')",
        "float(0.1)",
        "1.50",
        "id % 3 = 0",
        "x'ff'",
        "date'2025-03-04'",
        "timestamp'2025-03-04 05:06:07.000008'",
        "timestamp_ntz'2025-03-04 05:06:07.000008'",
        "interval 90 seconds",
        "array(1, null)",
        "map('k', array(id), 'l', null)",
        "named_struct('x', id, 'y', array(named_struct('z', '')))",
    ]
    nullable_exprs = [
        f"if(id % 2 = 0, null, {expr}) AS value{i}"
        for i, expr in enumerate(value_exprs)
    ]
    df = spark.range(300).selectExpr(
        "id AS seq", "string(id % 3) AS sensor_id", *nullable_exprs
    )
    sink = create_table(spark, "results")
    feed(make_sensor_query_starter(EchoProcessor(), sink), df)
    assert_rows(
        sink.read(),
        collect_tuples(
            process_keyed(
                df, ["sensor_id"], ["seq"], EchoProcessor(), EchoProcessor.result
            )
        ),
    )


def create_status_table(spark):
    return UpsertTable(
        spark,
        new_folder_path(spark, "status"),
        SERIES_KEY,
        ["last_seq", "alerts"],
        unique_batches=True,
    )


def run_status_batches(spark, *batches, rule=JumpRule()):
    """Run the status job, restarting between batches, and return the status and quarantine DataFrames."""
    table = create_status_table(spark)
    quarantine = create_table(spark, "quarantine")
    batch_dfs = [
        from_rows(spark, batch, SCHEMAS["sensor_readings"]) for batch in batches
    ]
    feed(
        lambda stream_df, options: status.start_sensor_status(
            stream_df, table, quarantine, options, rule
        ),
        *batch_dfs,
    )
    return table.read(), quarantine.read()


def test_status_job_reads_each_record_once(spark, tiny_slices):
    read_count = spark.sparkContext.accumulator(0)
    table = create_status_table(spark)
    quarantine = create_table(spark, "quarantine")

    def start_query(stream_df, options):
        counted_df = map_records(
            stream_df, lambda record: read_count.add(1) or record, stream_df.schema
        )
        return status.start_sensor_status(counted_df, table, quarantine, options)

    feed(start_query, readings(spark, 100, sensors=2))
    assert_rows(
        table.read(), [("0", "humidity", 98, 98.0, 48), ("1", "humidity", 99, 99.0, 49)]
    )
    assert read_count.value == 100


def test_status_job_handles_edge_case_and_duplicate_readings_at_batch_boundaries(spark):
    # Sensor ID -> (readings in the earlier batch, readings in the later batch, expected status).
    cases = {
        "jump": ([(1, 1.0), (2, 5.0)], [(3, 9.0), (4, 9.5)], (4, 9.5, 2)),
        "zero": ([(1, 5.0), (2, -0.0)], [(3, 9.0)], (3, 9.0, 1)),
        "null last": ([(1, 5.0), (2, None)], [(3, 9.0)], (3, 9.0, 0)),
        "null first": ([(1, 5.0)], [(2, None), (3, 9.0)], (3, 9.0, 0)),
        "nan": ([(1, NAN)], [(2, 9.0), (3, NAN)], (3, None, 0)),
        "infinite": ([(1, INFINITY)], [(2, 9.0), (3, -INFINITY)], (3, None, 2)),
        "twice": ([(1, 1.0), (1, 1.0)], [(2, 5.0), (2, 5.0)], (2, 5.0, 1)),
        "resent": ([(1, 1.0), (1, 5.0)], [(2, 5.0), (2, 9.0)], (2, 9.0, 2)),
        "resent after null": ([(1, 1.0)], [(2, None), (2, 9.0)], (2, 9.0, 0)),
        "late": ([(8, 1.0), (9, 5.0)], [(1, 5.5), (2, 20.0)], (9, 5.0, 2)),
        "": ([(1, 1.0)], [], (1, 1.0, 0)),
    }
    earlier_batch, later_batch = (
        [(seq, name, "k", value, 0) for name in cases for seq, value in cases[name][i]]
        for i in (0, 1)
    )
    missing_key_rows = [
        (5, None, "k", 1.0, 0),
        (6, "jump", None, 99.0, None),
        (6, None, None, None, None),
    ]
    status_df, quarantine_df = run_status_batches(
        spark, earlier_batch, [], missing_key_rows, later_batch + missing_key_rows
    )
    assert_rows(
        status_df, [(name, "k", *expected) for name, (_, _, expected) in cases.items()]
    )
    assert_rows(quarantine_df, missing_key_rows * 2)


def test_threshold_can_reference_any_column_of_first_reading_in_batch(spark):
    earlier_batch = [(1, name, "k", 10.0, 1) for name in "abc"]
    first_readings = [
        (2, "a", "k", 25.0, 1),
        (2, "b", "k", 25.0, 2),
        (2, "c", "k", 25.0, None),
    ]
    last_readings = [(3, name, "k", 26.0, 0) for name in "abc"]
    status_df, _ = run_status_batches(
        spark,
        earlier_batch,
        first_readings + last_readings,
        rule=JumpRule(F.col("prev_reading") * F.col("event_ms")),
    )
    assert_rows(status_df.select("sensor_id", "alerts"), [("a", 2), ("b", 1), ("c", 1)])


def test_stateful_stage_processes_backlogged_batches_in_order(
    spark, tmp_path, monkeypatch
):
    original_start_stream = status.start_stream
    table = create_status_table(spark)
    quarantine = create_table(spark, "quarantine")

    def start_reduce_stage_only(stream_df, write_batch, options, **kwargs):
        if options.checkpoint.endswith("/reduce"):
            return original_start_stream(stream_df, write_batch, options, **kwargs)
        return SimpleNamespace(
            processAllAvailable=lambda: None, stop=lambda: None, isActive=True
        )

    def run_job():
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/in", SCHEMAS["sensor_readings"]
        )
        status.start_sensor_status(
            stream_df, table, quarantine, StreamOptions(f"{tmp_path}/job", True)
        ).awaitTermination()

    with monkeypatch.context() as patch:
        patch.setattr(status, "start_stream", start_reduce_stage_only)
        for seq, value in (3, 1.0), (1, 1.5), (2, 9.0):
            batch_df = from_rows(
                spark, [(seq, "s", "k", value, 0)], SCHEMAS["sensor_readings"]
            )
            batch_df.write.mode("append").parquet(f"{tmp_path}/in")
            run_job()
    run_job()
    assert_rows(table.read(), [("s", "k", 3, 1.0, 1)])


def test_status_job_counts_retried_batch_once(spark):
    replay = Replay(readings(spark, 90, sensors=2), ["seq"], min_batches=3)
    table = create_status_table(spark)
    sinks = FailOnceSink(table, after_write=True), FailOnceSink(
        create_table(spark, "quarantine"), after_write=True
    )
    assert (
        replay.run(
            lambda: status.start_sensor_status(replay.stream(), *sinks, replay.options),
            restart=False,
        )
        == 2
    )
    assert_rows(
        table.read(), [("0", "humidity", 88, 88.0, 43), ("1", "humidity", 89, 89.0, 44)]
    )


def test_status_job_rejects_legacy_checkpoint_to_avoid_double_counting(spark, tmp_path):
    Path(tmp_path, "count").mkdir()
    stream_df = read_parquet_stream(spark, str(tmp_path), SCHEMAS["sensor_readings"])
    table = create_status_table(spark)
    with pytest.raises(ValueError, match="older layout"):
        status.start_sensor_status(
            stream_df,
            table,
            create_table(spark, "quarantine"),
            StreamOptions(str(tmp_path)),
        )
