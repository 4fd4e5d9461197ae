"""Plans that apply each extension point to the sensor readings, using code from ``keystrand.examples``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.examples import (
    CONVERTED_SCHEMA,
    FINDING_SCHEMA,
    CountAndExtremeTracker,
    DriftDetector,
    LatestReadingTracker,
    convert_units,
    find_faults,
)
from keystrand.operators.alerts import ARRIVAL_ORDER, SERIES_KEY
from keystrand.operators.keyed import midpoint
from keystrand.operators.user_code import flat_map_records, map_records, process_keyed
from keystrand.plans.common import labelled_union, create_table
from keystrand.sources.tables import load, load_repartitioned
from keystrand.streaming.processors import (
    PROCESSOR_STATE_SCHEMA,
    read_processor_state,
    start_processor,
)
from keystrand.streaming.replay import Replay
from keystrand.streaming.snapshots import Snapshot
from keystrand.workspace import new_folder_path


def user_map_convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the unit of each reading with a user-defined map function."""
    return map_records(
        _drop_event_time(load_repartitioned(spark, data_dir, "sensor_readings")),
        convert_units,
        CONVERTED_SCHEMA,
    )


def user_flat_map_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fields of each reading with a user-defined flat-map function and return the findings."""
    findings = flat_map_records(
        load_repartitioned(spark, data_dir, "sensor_readings"),
        find_faults,
        FINDING_SCHEMA,
    )
    return findings.select("seq", "emit_idx", "finding")


def user_keyed_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gradual drift in each series with a stateful processor."""
    readings = _drop_event_time(load(spark, data_dir, "sensor_readings"))
    return process_keyed(
        readings, SERIES_KEY, ARRIVAL_ORDER, DriftDetector(), DriftDetector.result
    )


def user_map_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sensor's latest value per kind with a streaming processor whose map state survives a restart."""
    replay = Replay(
        _drop_event_time(load(spark, data_dir, "sensor_readings")),
        ARRIVAL_ORDER,
        min_batches=3,
    )
    stream = replay.stream()
    tracker = LatestReadingTracker()
    sink = create_table(spark, "latest-values")
    replay.run(
        lambda: start_processor(
            stream,
            ["sensor_id"],
            ARRIVAL_ORDER,
            tracker,
            tracker.result,
            sink,
            replay.options,
        )
    )
    return sink.read()


def user_processor_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming processor before and after an upgrade that keeps one state map, drops one and adds one."""
    readings = _drop_event_time(load(spark, data_dir, "sensor_readings"))
    replay = Replay(
        readings,
        ARRIVAL_ORDER,
        min_batches=1,
        stage=(F.col("seq") > midpoint(readings, "seq")).cast("int"),
    )
    snapshot = Snapshot(
        spark,
        new_folder_path(spark, "snapshots"),
        "before-upgrade",
        PROCESSOR_STATE_SCHEMA,
    )
    old_tracker = CountAndExtremeTracker("lowest", min)
    new_tracker = CountAndExtremeTracker("highest", max)
    old_sink = create_table(spark, "extremes")
    new_sink = create_table(spark, "extremes")
    start = partial(start_processor, replay.stream(), ["sensor_id"], ARRIVAL_ORDER)

    replay.run(
        partial(start, old_tracker, old_tracker.result, old_sink, replay.options),
        restart=False,
        last_stage=0,
    )
    snapshot.save(
        read_processor_state(spark, replay.options.checkpoint),
        replay.options.checkpoint,
    )
    replay.run(
        partial(
            start,
            new_tracker,
            new_tracker.result,
            new_sink,
            replay.redeployed(),
            snapshot,
            ["lowest"],
        ),
        restart=False,
    )
    results = labelled_union("version", {1: old_sink.read(), 2: new_sink.read()})
    return results.select(
        "seq", *SERIES_KEY, "version", "n_readings", "lowest", "highest"
    )


def _drop_event_time(readings: DataFrame) -> DataFrame:
    # Spark cannot tell which columns Python code reads, so unused ones must be pruned manually.
    return readings.drop("event_ms")
